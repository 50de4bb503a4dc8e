-- uses: relevant_films
WITH steps (step_no, step, n_rows) AS (
    SELECT 1, 'title_rows', count(*) FROM title_basics
    UNION ALL SELECT 2, 'film_rows', count(*) FROM typed_titles
    UNION ALL SELECT 3, 'distinct_films', count(DISTINCT tconst) FROM typed_titles
    UNION ALL SELECT 4, 'plausible_films', count(*) FROM silver_movies
    UNION ALL SELECT 5, 'rated_films', count(*) FROM rated_films
    UNION ALL SELECT 6, 'relevant_films', count(*) FROM relevant_films
)
SELECT *, (100000 * n_rows // nullif(max(n_rows) OVER (), 0) + 5) // 10 / 100 AS pct_of_titles
FROM steps
