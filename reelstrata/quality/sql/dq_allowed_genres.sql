SELECT value, count(*) AS n_rows
FROM (
    SELECT unnest(list_distinct(string_split(genres, ','))) AS value
    FROM title_basics
    WHERE titleType = 'movie' AND genres <> '\N'
)
WHERE value NOT IN (SELECT genre FROM allowed_genres)
GROUP BY value
