-- uses: relevant_films, silver_genre_bridge
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY average_rating DESC, num_votes DESC, tconst
       )::INTEGER AS place,
       tconst, primary_title, average_rating, num_votes
FROM relevant_films JOIN silver_genre_bridge USING (tconst)
QUALIFY place <= 10
