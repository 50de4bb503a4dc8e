-- uses: relevant_films, silver_genre_bridge, silver_director_bridge, vote_bands
WITH traits AS (
    SELECT tconst, 'genre:' || genre AS trait FROM silver_genre_bridge
    UNION SELECT tconst, 'decade:' || decade FROM relevant_films
    UNION SELECT tconst, 'runtime:' || runtime_band FROM relevant_films
    UNION
    SELECT tconst, 'votes:' || votes_bucket
    FROM relevant_films JOIN vote_bands ON num_votes BETWEEN fewest AND most
    UNION
    SELECT tconst, 'director:prolific'
    FROM silver_director_bridge SEMI JOIN relevant_films USING (tconst)
    QUALIFY count(*) OVER (PARTITION BY nconst) >= 5
),
baskets AS (
    SELECT tconst, micros, list_sort(list(trait)) AS items
    FROM relevant_films JOIN traits USING (tconst)
    WHERE trait IS NOT NULL
    GROUP BY tconst, micros
),
subsets AS (
    SELECT micros, list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS chosen
    FROM (SELECT *, unnest(range(1, 1::BIGINT << len(items))) AS mask FROM baskets)
)
SELECT array_to_string(chosen, ',') AS profile, len(chosen)::INTEGER AS n_traits,
       count(*) AS n_movies, count(*) FILTER (micros >= 7000000) AS n_high,
       (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating,
       n_high / n_movies / (SELECT nullif(avg((average_rating >= 7)::INT), 0) FROM relevant_films)
           AS lift
FROM subsets
GROUP BY chosen
HAVING count(*) >= 50
