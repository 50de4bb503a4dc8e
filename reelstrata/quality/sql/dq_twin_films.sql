-- uses: gold_dim_movie
SELECT *, min(tconst) OVER twins AS group_tconst, count(*) OVER twins AS group_size
FROM (
    SELECT tconst, regexp_replace(trim(lower(primary_title), ' '), ' +', ' ', 'g') AS match_title,
           start_year
    FROM gold_dim_movie
    WHERE start_year IS NOT NULL AND primary_title <> '\N' AND match_title <> ''
)
WINDOW twins AS (PARTITION BY match_title, start_year)
QUALIFY group_size > 1
