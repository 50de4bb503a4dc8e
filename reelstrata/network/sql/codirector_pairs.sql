-- uses: known_credits, relevant_films
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS n_movies,
       count(micros) AS n_relevant, (sum(micros) // n_relevant + 5000) // 10000 / 100 AS avg_rating
FROM known_credits a JOIN known_credits b USING (tconst) LEFT JOIN relevant_films USING (tconst)
WHERE a.nconst < b.nconst
GROUP BY a.nconst, b.nconst
HAVING n_movies >= 2
