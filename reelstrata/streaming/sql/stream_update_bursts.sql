-- uses: stream_distinct_updates
WITH gaps AS (
    SELECT *, updated_at - lag(updated_at) OVER (PARTITION BY tconst ORDER BY updated_at) AS gap
    FROM stream_distinct_updates
), bursts AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTES)
               OVER (PARTITION BY tconst ORDER BY updated_at) AS burst
    FROM gaps
)
SELECT tconst, min(updated_at) AS first_at, max(updated_at) AS last_at, count(*) AS n_updates,
       min(average_rating) AS min_rating, max(average_rating) AS max_rating
FROM bursts
GROUP BY tconst, burst
HAVING n_updates >= 3
