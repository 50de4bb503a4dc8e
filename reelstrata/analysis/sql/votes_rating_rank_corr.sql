-- uses: gold_fact_ratings
WITH populations (population, min_votes) AS (VALUES ('all', 0), ('relevant', 1000)),
ranked AS (
    SELECT population, tconst,
           rank() OVER (PARTITION BY population ORDER BY num_votes)
               + (count(*) OVER (PARTITION BY population, num_votes) - 1) / 2 AS by_votes,
           rank() OVER (PARTITION BY population ORDER BY average_rating)
               + (count(*) OVER (PARTITION BY population, average_rating) - 1) / 2 AS by_rating
    FROM populations LEFT JOIN gold_fact_ratings ON num_votes >= min_votes
)
SELECT population, count(tconst) AS n_movies,
       nullif(round(corr(by_votes, by_rating), 3), 'NaN') AS spearman_r
FROM ranked
GROUP BY population
