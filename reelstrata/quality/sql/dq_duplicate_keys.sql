WITH keys (table_name, key_value, n_rows, n_versions) AS (
    SELECT 'title_basics', tconst, count(*), count(DISTINCT t)
    FROM title_basics t WHERE titleType = 'movie' GROUP BY tconst
    UNION ALL SELECT 'title_ratings', tconst, count(*), count(DISTINCT t)
    FROM title_ratings t GROUP BY tconst
    UNION ALL SELECT 'title_crew', tconst, count(*), count(DISTINCT t)
    FROM title_crew t GROUP BY tconst
    UNION ALL SELECT 'name_basics', nconst, count(*), count(DISTINCT t)
    FROM name_basics t GROUP BY nconst
)
SELECT * FROM keys WHERE n_rows > 1
