-- uses: rated_films
SELECT row_number() OVER (ORDER BY average_rating DESC, num_votes DESC, tconst) AS chart_position,
       rank() OVER (ORDER BY average_rating DESC) AS rating_rank,
       tconst, primary_title, average_rating, num_votes
FROM rated_films
