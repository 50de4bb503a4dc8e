-- uses: movies_apply_changes, ratings_upsert
WITH films AS (
    SELECT 'before' AS state, * FROM silver_movies LEFT JOIN silver_ratings USING (tconst)
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM movies_apply_changes LEFT JOIN ratings_upsert USING (tconst)
), states AS (
    SELECT state, count(*) AS n_movies, count(num_votes) AS n_rated,
           count(*) FILTER (num_votes >= 1000) AS n_relevant, sum(num_votes) AS total_votes,
           (sum(round(average_rating * 1000000)::BIGINT) // n_rated + 5000) // 10000 / 100
               AS avg_rating,
           (100000 * (n_movies - count(startYear)) // n_movies + 5) // 10 / 100 AS pct_unknown_year,
           (100000 * (n_movies - count(runtimeMinutes)) // n_movies + 5) // 10 / 100
               AS pct_unknown_runtime,
           (100000 * (n_movies - count(genres)) // n_movies + 5) // 10 / 100 AS pct_unknown_genres
    FROM films
    GROUP BY state
)
SELECT measure, max(value) FILTER (state = 'before') AS before,
       max(value) FILTER (state = 'after') AS after,
       round((100 * (after - before) / nullif(before, 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS pct_change,
       coalesce(abs(pct_change) > 10, before IS DISTINCT FROM after) AS is_suspect
FROM states UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (state))))
GROUP BY measure
