-- uses: rated_films
SELECT row_number() OVER (ORDER BY damped_rating DESC, tconst)::INTEGER AS place, *
FROM (
    SELECT tconst, primary_title, average_rating, num_votes,
           (num_votes * average_rating + 1000 * avg(average_rating) OVER ()) / (num_votes + 1000.0)
               AS damped_rating
    FROM rated_films
)
QUALIFY place <= 250
