-- uses: relevant_films, silver_genre_bridge
SELECT genre, count(*) AS n_movies, sum(share) AS film_share, avg(average_rating) AS plain_rating,
       sum(share * average_rating) / sum(share) AS share_rating,
       sum(num_votes * average_rating) / sum(num_votes) AS vote_rating
FROM relevant_films
JOIN (
    SELECT *, 1 / count(*) OVER (PARTITION BY tconst) AS share FROM silver_genre_bridge
) USING (tconst)
GROUP BY genre
HAVING n_movies >= 50
