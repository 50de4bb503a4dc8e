-- The raw rating rows, with their numbers read.
SELECT *,
       CASE WHEN regexp_full_match(averageRating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(averageRating AS DOUBLE) END AS average_rating,
       CASE WHEN regexp_full_match(numVotes, ' *[+-]?[0-9]+ *')
            THEN try_cast(numVotes AS INTEGER) END AS num_votes,
       row_number() OVER (PARTITION BY tconst ORDER BY average_rating, num_votes) AS copy_no
FROM title_ratings
