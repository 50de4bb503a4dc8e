-- uses: relevant_films, silver_director_bridge
SELECT nconst, tconst, (row_number() OVER career)::INTEGER AS film_no, start_year, average_rating,
       lag(average_rating) OVER career AS previous_rating,
       start_year - lag(start_year) OVER career AS gap_years,
       (sum(micros) OVER career // film_no + 5000) // 10000 / 100 AS career_rating
FROM relevant_films JOIN silver_director_bridge USING (tconst)
WHERE start_year IS NOT NULL
WINDOW career AS (PARTITION BY nconst ORDER BY start_year, tconst)
