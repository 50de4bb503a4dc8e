-- uses: movies_apply_changes
SELECT tconst,
       CASE WHEN a.tconst IS NULL THEN 'added'
            WHEN b.tconst IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(
           ',',
           if(a.primary_title IS DISTINCT FROM b.primary_title, 'primary_title', NULL),
           if(a.startYear IS DISTINCT FROM b.startYear, 'startYear', NULL),
           if(a.runtimeMinutes IS DISTINCT FROM b.runtimeMinutes, 'runtimeMinutes', NULL),
           if(a.genres IS DISTINCT FROM b.genres, 'genres', NULL)
       ) END AS changed_columns
FROM silver_movies a FULL JOIN movies_apply_changes b USING (tconst)
WHERE changed_columns IS DISTINCT FROM ''
