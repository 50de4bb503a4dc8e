-- uses: stream_latest_film_ratings, vote_bands
SELECT votes_bucket, (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating,
       count(*) AS n_movies
FROM (SELECT *, round(average_rating * 1000000)::BIGINT AS micros FROM stream_latest_film_ratings)
JOIN vote_bands ON num_votes BETWEEN fewest AND most
GROUP BY votes_bucket
