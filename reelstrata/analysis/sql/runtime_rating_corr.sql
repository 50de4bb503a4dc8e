-- uses: relevant_films
SELECT nullif(round(corr(coalesce(runtime_minutes, 0), average_rating), 3), 'NaN') AS pearson_r,
       count(*) AS n_movies
FROM relevant_films
