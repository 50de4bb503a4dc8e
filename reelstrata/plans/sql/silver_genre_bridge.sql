-- uses: silver_movies
SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM silver_movies
