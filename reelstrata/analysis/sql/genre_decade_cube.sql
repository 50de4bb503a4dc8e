-- uses: relevant_films, silver_genre_bridge
WITH members (grain, genre, decade, num_votes, micros) AS (
    SELECT 'genre_decade', genre, decade, num_votes, micros
    FROM relevant_films JOIN silver_genre_bridge USING (tconst)
    UNION ALL SELECT 'genre', genre, NULL, num_votes, micros
    FROM relevant_films JOIN silver_genre_bridge USING (tconst)
    UNION ALL SELECT 'decade', NULL, decade, num_votes, micros FROM relevant_films
    UNION ALL SELECT 'all', NULL, NULL, num_votes, micros FROM relevant_films
)
SELECT grain, genre, decade, count(*) AS n_movies, sum(num_votes)::BIGINT AS total_votes,
       (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating
FROM members
GROUP BY grain, genre, decade
