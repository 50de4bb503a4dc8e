-- uses: rated_films, vote_bands
WITH films AS (
    SELECT votes_bucket, if(runtime_minutes IS NULL, NULL, micros) AS known,
           if(runtime_minutes IS NULL, micros, NULL) AS unknown
    FROM rated_films JOIN vote_bands ON num_votes BETWEEN fewest AND most
)
SELECT votes_bucket, count(*) AS n_movies,
       (100000 * count(unknown) // n_movies + 5) // 10 / 100 AS pct_unknown,
       (sum(known) // count(known) + 5000) // 10000 / 100 AS rating_if_known,
       (sum(unknown) // count(unknown) + 5000) // 10000 / 100 AS rating_if_unknown
FROM films
GROUP BY votes_bucket
