-- uses: relevant_films, gold_dim_director
WITH sums AS (
    SELECT nconst, count(*) AS n, sum(micros) AS total, sum(micros * micros) AS squares
    FROM relevant_films JOIN silver_director_bridge USING (tconst)
    GROUP BY nconst
)
SELECT nconst, primary_name, n AS n_movies, (total // n + 5000) // 10000 / 100 AS avg_rating,
       floor((sqrt((n * squares - total * total) // nullif(n * (n - 1), 0)) + 5000) / 10000) / 100
           AS stddev_rating
FROM sums JOIN gold_dim_director USING (nconst)
