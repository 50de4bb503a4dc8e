-- uses: director_stats
SELECT * FROM director_stats WHERE n_movies >= 5 ORDER BY avg_rating DESC, nconst LIMIT 15
