-- The raw film rows, with their numbers read.
SELECT *,
       CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *')
            THEN try_cast(startYear AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(runtimeMinutes, ' *[+-]?[0-9]+ *')
            THEN try_cast(runtimeMinutes AS INTEGER) END AS runtime,
       row_number() OVER (
           PARTITION BY tconst ORDER BY primaryTitle, year, runtime, nullif(genres, '\N')
       ) AS copy_no
FROM title_basics
WHERE titleType = 'movie'
