WITH credits AS (
    SELECT unnest(list_distinct(string_split(directors, ','))) AS nconst
    FROM title_crew
    WHERE directors <> '\N'
)
SELECT 'rating_title' AS check_name, tconst AS key_value, count(*) AS n_rows
FROM title_ratings ANTI JOIN title_basics USING (tconst) GROUP BY tconst
UNION ALL SELECT 'crew_title', tconst, count(*)
FROM title_crew ANTI JOIN title_basics USING (tconst) GROUP BY tconst
UNION ALL SELECT 'crew_director', nconst, count(*)
FROM credits ANTI JOIN name_basics USING (nconst) GROUP BY nconst
