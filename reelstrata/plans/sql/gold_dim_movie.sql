-- uses: silver_movies
SELECT tconst, primary_title, startYear AS start_year, (startYear // 10 * 10)::BIGINT AS decade,
       runtimeMinutes AS runtime_minutes
FROM silver_movies
