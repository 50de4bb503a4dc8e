-- uses: relevant_films, silver_genre_bridge
SELECT genre, (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating, count(*) AS n_movies
FROM relevant_films JOIN silver_genre_bridge USING (tconst)
GROUP BY genre
HAVING n_movies >= 50
ORDER BY avg_rating DESC, genre
