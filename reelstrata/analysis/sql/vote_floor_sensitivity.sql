-- uses: rated_films, silver_genre_bridge
SELECT min_votes, genre, count(*) AS n_movies,
       (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating,
       row_number() OVER (PARTITION BY min_votes ORDER BY avg_rating DESC, genre)::INTEGER AS place
FROM rated_films
JOIN silver_genre_bridge USING (tconst)
JOIN (SELECT unnest([0, 100, 1000, 10000, 100000]) AS min_votes) ON num_votes >= min_votes
GROUP BY min_votes, genre
HAVING n_movies >= 50
