-- uses: gold_dim_movie, gold_dim_director, gold_fact_ratings, silver_genre_bridge
SELECT 'dim_movie' AS table_name, count(*) AS n_rows, count(DISTINCT tconst) AS n_keys
FROM gold_dim_movie
UNION ALL SELECT 'dim_director', count(*), count(DISTINCT nconst) FROM gold_dim_director
UNION ALL SELECT 'bridge_movie_genre', count(*), count(DISTINCT tconst) FROM silver_genre_bridge
UNION ALL
SELECT 'bridge_movie_director', count(*), count(DISTINCT tconst) FROM silver_director_bridge
UNION ALL SELECT 'fact_movie_ratings', count(*), count(DISTINCT tconst) FROM gold_fact_ratings
