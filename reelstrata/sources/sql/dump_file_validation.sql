WITH lines AS (
    SELECT *,
           row_number() OVER file AS position,
           string_split(first_value(line_text) OVER file, chr(9)) AS header,
           len(string_split(line_text, chr(9))) AS n_fields,
           trim(line_text, ' ' || chr(9)) = '' AS is_blank,
           CASE file_name
               WHEN 'title.basics.tsv.gz' THEN
                   ['tconst', 'titleType', 'primaryTitle', 'startYear', 'runtimeMinutes', 'genres']
               WHEN 'title.ratings.tsv.gz' THEN ['tconst', 'averageRating', 'numVotes']
               WHEN 'title.crew.tsv.gz' THEN ['tconst', 'directors']
               WHEN 'name.basics.tsv.gz' THEN ['nconst', 'primaryName']
           END AS required
    FROM dump_lines
    WINDOW file AS (PARTITION BY delivery_id, file_name ORDER BY line_no)
)
SELECT delivery_id, file_name, len(header)::INTEGER AS n_columns,
       coalesce(array_to_string([c FOR c IN required IF NOT list_contains(header, c)], ','), '')
           AS missing_columns,
       count(*) FILTER (position > 1 AND NOT is_blank) AS n_rows,
       count(*) FILTER (position > 1 AND is_blank) AS n_blank,
       count(*) FILTER (position > 1 AND NOT is_blank AND n_fields < len(header)) AS n_short,
       count(*) FILTER (position > 1 AND NOT is_blank AND n_fields > len(header)) AS n_long,
       required IS NOT NULL AND missing_columns = '' AND n_rows > 0 AS is_loadable
FROM lines
GROUP BY delivery_id, file_name, header, required
