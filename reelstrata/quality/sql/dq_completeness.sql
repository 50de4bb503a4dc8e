-- uses: typed_titles
WITH counts (column_name, n_rows, n_known) AS (
    SELECT 'startYear', count(*), count(nullif(startYear, '\N')) FROM typed_titles
    UNION ALL
    SELECT 'runtimeMinutes', count(*), count(nullif(runtimeMinutes, '\N')) FROM typed_titles
    UNION ALL SELECT 'genres', count(*), count(nullif(genres, '\N')) FROM typed_titles
    UNION ALL SELECT 'directors', count(*), count(nullif(directors, '\N')) FROM title_crew
    UNION ALL
    SELECT 'averageRating', count(*), count(nullif(averageRating, '\N')) FROM title_ratings
)
SELECT column_name, n_rows, n_rows - n_known AS n_missing,
       (100000 * n_missing // nullif(n_rows, 0) + 5) // 10 / 100 AS pct_missing
FROM counts
