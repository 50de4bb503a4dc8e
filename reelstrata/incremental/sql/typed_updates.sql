-- The raw feed rows, with their numbers read and the first fault that applies.
SELECT *,
       CASE WHEN regexp_full_match(averageRating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(averageRating AS DOUBLE) END AS average_rating,
       CASE WHEN regexp_full_match(numVotes, ' *[+-]?[0-9]+ *')
            THEN try_cast(numVotes AS INTEGER) END AS num_votes,
       CASE WHEN updated_at IS NULL THEN 'no_time'
            WHEN coalesce(average_rating, -1) NOT BETWEEN 0 AND 10 THEN 'bad_rating'
            WHEN coalesce(num_votes, -1) < 0 THEN 'bad_votes'
            ELSE 'accepted' END AS outcome
FROM rating_updates
