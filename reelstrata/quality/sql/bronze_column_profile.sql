WITH cells AS (
    SELECT 'title_basics' AS table_name, *
    FROM title_basics UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_ratings', *
    FROM title_ratings UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'title_crew', *
    FROM title_crew UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'name_basics', *
    FROM name_basics UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT table_name, column_name, nullif(text, '\N') AS value, count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
       count(value) AS n_distinct,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM frequencies
GROUP BY table_name, column_name
