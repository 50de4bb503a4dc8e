-- uses: gold_dim_movie, gold_dim_director, gold_fact_ratings, silver_genre_bridge
SELECT * REPLACE (coalesce(n_directors, 0) AS n_directors)
FROM gold_dim_movie
LEFT JOIN gold_fact_ratings USING (tconst)
LEFT JOIN (
    SELECT tconst, string_agg(genre, ',' ORDER BY genre) AS genres
    FROM silver_genre_bridge
    GROUP BY tconst
) USING (tconst)
LEFT JOIN (
    SELECT tconst, count(*) AS n_directors,
           string_agg(primary_name, '; ' ORDER BY nconst) AS director_names
    FROM silver_director_bridge JOIN gold_dim_director USING (nconst)
    GROUP BY tconst
) USING (tconst)
