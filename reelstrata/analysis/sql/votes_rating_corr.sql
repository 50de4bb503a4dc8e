-- uses: gold_fact_ratings
SELECT nullif(round(corr(ln(1.0 + num_votes), average_rating), 3), 'NaN') AS pearson_r,
       count(*) AS n_movies
FROM gold_fact_ratings
