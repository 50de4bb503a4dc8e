-- uses: silver_genre_bridge, silver_ratings, valid_updates
WITH month_ends AS (
    SELECT month_start, tconst, num_votes, round(average_rating * 1000000)::BIGINT AS micros
    FROM (SELECT DISTINCT date_trunc('month', updated_at)::DATE AS month_start FROM valid_updates)
    JOIN (SELECT * FROM valid_updates UNION ALL SELECT *, '-infinity' FROM silver_ratings)
        ON updated_at::TIMESTAMP < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, tconst ORDER BY updated_at::TIMESTAMP DESC
    ) = 1
)
SELECT month_start, genre, (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating,
       count(*) AS n_movies
FROM month_ends JOIN silver_genre_bridge USING (tconst)
WHERE num_votes >= 1000
GROUP BY month_start, genre
HAVING n_movies >= 50
