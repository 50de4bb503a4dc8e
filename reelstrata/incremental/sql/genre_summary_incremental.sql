-- uses: movies_apply_changes, ratings_upsert
SELECT genre, (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating, count(*) AS n_movies
FROM (
    SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre,
           round(average_rating * 1000000)::BIGINT AS micros
    FROM movies_apply_changes JOIN ratings_upsert USING (tconst)
    WHERE num_votes >= 1000
)
GROUP BY genre
HAVING n_movies >= 50
