-- uses: typed_updates
SELECT tconst, average_rating, num_votes, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM typed_updates
WHERE outcome = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY tconst, updated_at ORDER BY num_votes DESC, average_rating DESC
) = 1
