-- uses: silver_movies, silver_ratings, valid_updates
WITH closings AS (
    SELECT tconst, updated_at::DATE AS update_day, arg_max(num_votes, updated_at) AS closing_votes
    FROM valid_updates SEMI JOIN silver_movies USING (tconst)
    GROUP BY tconst, update_day
), gains AS (
    SELECT *,
           closing_votes::BIGINT - coalesce(
               lag(closing_votes) OVER (PARTITION BY tconst ORDER BY update_day), num_votes, 0
           ) AS vote_gain
    FROM closings LEFT JOIN silver_ratings USING (tconst)
)
SELECT update_day,
       row_number() OVER (
           PARTITION BY update_day ORDER BY vote_gain DESC, tconst
       )::INTEGER AS place,
       tconst, closing_votes, vote_gain
FROM gains
WHERE vote_gain > 0
QUALIFY place <= 10
