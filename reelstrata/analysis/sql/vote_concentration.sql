-- uses: rated_films
WITH placed AS (
    SELECT decade, num_votes, count(*) OVER (PARTITION BY decade) AS n_movies,
           row_number() OVER (PARTITION BY decade ORDER BY num_votes DESC) AS place
    FROM rated_films
    WHERE decade IS NOT NULL
)
SELECT decade, n_movies, sum(num_votes)::BIGINT AS total_votes,
       sum(num_votes) FILTER (place <= ceil(n_movies / 100)) / nullif(total_votes, 0) AS top_share,
       sum(num_votes * (n_movies + 1 - 2 * place)) / n_movies / nullif(total_votes, 0) AS gini
FROM placed
GROUP BY decade, n_movies
