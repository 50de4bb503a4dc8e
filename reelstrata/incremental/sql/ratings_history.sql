-- uses: valid_updates
WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY tconst ORDER BY updated_at)
               - row_number() OVER (PARTITION BY tconst, average_rating ORDER BY updated_at) AS run
    FROM valid_updates
)
SELECT tconst, min(updated_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from) AS valid_to,
       average_rating, count(*) AS n_updates, arg_max(num_votes, updated_at) AS last_votes
FROM runs
GROUP BY tconst, average_rating, run
