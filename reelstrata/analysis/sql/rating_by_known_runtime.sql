-- uses: relevant_films
SELECT coalesce(runtime_band, 'all') AS runtime_bucket,
       (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating, count(*) AS n_movies,
       nullif(round(corr(runtime_minutes, average_rating), 3), 'NaN') AS pearson_r
FROM relevant_films
WHERE runtime_minutes IS NOT NULL
GROUP BY ROLLUP (runtime_band)
