-- uses: relevant_films, silver_genre_bridge
WITH tagged AS (
    SELECT tconst, genre, micros, count(*) OVER (PARTITION BY genre) AS genre_size
    FROM relevant_films JOIN silver_genre_bridge USING (tconst)
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies,
       (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating,
       count(*) * (SELECT count(DISTINCT tconst) FROM tagged) / (a.genre_size * b.genre_size)
           AS lift
FROM tagged a JOIN tagged b USING (tconst, micros)
WHERE a.genre < b.genre
GROUP BY a.genre, b.genre, a.genre_size, b.genre_size
