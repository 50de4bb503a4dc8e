-- uses: typed_updates
SELECT DISTINCT tconst, updated_at AT TIME ZONE 'UTC' AS updated_at, average_rating, num_votes
FROM typed_updates
WHERE outcome = 'accepted'
  AND (epoch_us(received_at) - epoch_us(updated_at)) / 3600e6 BETWEEN 0 AND 168
