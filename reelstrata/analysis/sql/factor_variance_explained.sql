-- uses: relevant_films, silver_genre_bridge, silver_director_bridge, vote_bands
WITH members AS (
    SELECT average_rating, unnest(['genres', 'directors', 'decade', 'runtime', 'votes']) AS factor,
           unnest([genres, directors, decade::VARCHAR, runtime_band, votes_bucket]) AS label
    FROM relevant_films
    JOIN vote_bands ON num_votes BETWEEN fewest AND most
    LEFT JOIN (
        SELECT tconst, string_agg(genre, ',' ORDER BY genre) AS genres
        FROM silver_genre_bridge GROUP BY tconst
    ) USING (tconst)
    LEFT JOIN (
        SELECT tconst, string_agg(nconst, ',' ORDER BY nconst) AS directors
        FROM silver_director_bridge GROUP BY tconst
    ) USING (tconst)
), gaps AS (
    SELECT factor, row_number() OVER (PARTITION BY factor, label) = 1 AS opens_group,
           avg(average_rating) OVER (PARTITION BY factor) AS overall,
           avg(average_rating) OVER (PARTITION BY factor, label) - overall AS group_gap,
           average_rating - overall AS film_gap
    FROM members
), factors AS (
    SELECT factor, count(film_gap) AS n_movies, count(*) FILTER (opens_group) AS n_groups,
           if(max(film_gap) > min(film_gap), sum(group_gap ^ 2) / sum(film_gap ^ 2), NULL) AS share
    FROM (SELECT unnest(['genres', 'directors', 'decade', 'runtime', 'votes']) AS factor)
    LEFT JOIN gaps USING (factor)
    GROUP BY factor
)
SELECT factor, n_movies, n_groups, round(share, 4) AS eta_squared,
       round(1 - (1 - share) * (n_movies - 1) / nullif(n_movies - n_groups, 0), 4) AS adjusted
FROM factors
