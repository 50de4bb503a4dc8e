-- uses: relevant_films, rating_by_decade
SELECT tconst, decade, average_rating, n_movies AS n_peers,
       (rank() OVER (PARTITION BY decade ORDER BY average_rating) - 1) / n_movies AS share_below,
       avg_rating AS decade_rating
FROM relevant_films JOIN rating_by_decade USING (decade)
