-- uses: relevant_films
WITH years AS (
    SELECT films.start_year, count(*) AS n_movies, count(rated.tconst) AS n_rated,
           count(micros) AS n_relevant, sum(micros) AS total
    FROM gold_dim_movie AS films
    LEFT JOIN gold_fact_ratings AS rated USING (tconst)
    LEFT JOIN relevant_films USING (tconst)
    WHERE films.start_year IS NOT NULL
    GROUP BY films.start_year
)
SELECT * EXCLUDE (total), (total // n_relevant + 5000) // 10000 / 100 AS avg_rating,
       (sum(total) OVER span // sum(n_relevant) OVER span + 5000) // 10000 / 100 AS moving_rating
FROM years
WINDOW span AS (ORDER BY start_year RANGE 4 PRECEDING)
