-- uses: rated_films, vote_bands
SELECT votes_bucket, (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating,
       count(*) AS n_movies
FROM rated_films JOIN vote_bands ON num_votes BETWEEN fewest AND most
GROUP BY votes_bucket
