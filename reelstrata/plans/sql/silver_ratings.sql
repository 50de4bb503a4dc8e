-- uses: typed_ratings
SELECT tconst, average_rating, num_votes
FROM typed_ratings
WHERE copy_no = 1 AND average_rating BETWEEN 0 AND 10 AND num_votes >= 0
