-- uses: silver_movies, silver_ratings, valid_updates
SELECT tconst, updated_at AS crossed_at, u.average_rating, u.num_votes,
       dumped.num_votes AS starting_votes
FROM valid_updates u
SEMI JOIN silver_movies USING (tconst)
LEFT JOIN silver_ratings dumped USING (tconst)
WHERE coalesce(dumped.num_votes, 0) < 1000 AND u.num_votes >= 1000
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY updated_at) = 1
