-- uses: ratings_upsert, silver_movies
SELECT * FROM ratings_upsert SEMI JOIN silver_movies USING (tconst)
