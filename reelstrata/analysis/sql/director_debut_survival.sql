-- uses: gold_dim_movie, gold_fact_ratings, silver_director_bridge
WITH debuts AS (
    SELECT tconst, count(*) OVER (PARTITION BY nconst) AS n_films
    FROM gold_dim_movie JOIN silver_director_bridge USING (tconst)
    WHERE start_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY start_year, tconst) = 1
)
SELECT floor(average_rating)::INTEGER AS debut_band, count(*) AS n_directors,
       count(*) FILTER (n_films >= 2) AS n_returned, count(*) FILTER (n_films >= 5) AS n_five_films,
       n_returned / n_directors AS return_rate
FROM debuts JOIN gold_fact_ratings USING (tconst)
WHERE num_votes >= 1000
GROUP BY debut_band
