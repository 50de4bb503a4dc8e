-- uses: relevant_films
SELECT decade, (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating, count(*) AS n_movies
FROM relevant_films
WHERE decade IS NOT NULL
GROUP BY decade
ORDER BY decade
