-- uses: relevant_films
SELECT coalesce(runtime_band, '150+ min') AS runtime_bucket,
       (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating, count(*) AS n_movies
FROM relevant_films
GROUP BY runtime_bucket
ORDER BY avg_rating, runtime_bucket
