-- uses: silver_movies, silver_ratings
SELECT * FROM silver_ratings SEMI JOIN silver_movies USING (tconst)
