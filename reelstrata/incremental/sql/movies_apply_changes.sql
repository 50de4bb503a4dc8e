-- uses: silver_movies
WITH deciding AS (
    SELECT *,
           CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *')
                THEN try_cast(startYear AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(runtimeMinutes, ' *[+-]?[0-9]+ *')
                THEN try_cast(runtimeMinutes AS INTEGER) END AS runtime
    FROM title_changes
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM silver_movies ANTI JOIN deciding USING (tconst)
UNION ALL
SELECT tconst, primaryTitle, year, runtime, nullif(genres, '\N')
FROM deciding
WHERE NOT is_deleted AND titleType = 'movie'
  AND (year IS NULL OR year BETWEEN 1874 AND 2027)
  AND (runtime IS NULL OR runtime BETWEEN 1 AND 800)
