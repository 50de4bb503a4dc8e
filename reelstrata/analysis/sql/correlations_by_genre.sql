-- uses: relevant_films, rating_by_genre
SELECT genre, factor, count(value) AS n_movies,
       nullif(round(corr(value, average_rating), 3), 'NaN') AS pearson_r
FROM (
    SELECT genre, average_rating, unnest(['runtime', 'year', 'log_votes']) AS factor,
           unnest([runtime_minutes, start_year, ln(1.0 + num_votes)]) AS value
    FROM relevant_films JOIN silver_genre_bridge USING (tconst)
)
SEMI JOIN rating_by_genre USING (genre)
GROUP BY genre, factor
