-- uses: silver_movies, silver_ratings, silver_genre_bridge, silver_director_bridge, silver_names
SELECT 'movies' AS table_name, count(*) AS n_rows, count(DISTINCT tconst) AS n_keys
FROM silver_movies
UNION ALL SELECT 'ratings', count(*), count(DISTINCT tconst) FROM silver_ratings
UNION ALL SELECT 'movie_genre_bridge', count(*), count(DISTINCT tconst) FROM silver_genre_bridge
UNION ALL
SELECT 'movie_director_bridge', count(*), count(DISTINCT tconst) FROM silver_director_bridge
UNION ALL SELECT 'names', count(*), count(DISTINCT nconst) FROM silver_names
