-- uses: rating_by_genre, runtime_rating_corr, rating_by_runtime_band, director_cohorts
-- uses: top_directors, rating_by_decade, votes_rating_corr, rating_by_votes_band
SELECT 'genre' AS section, genre AS label, avg_rating AS value, n_movies AS n FROM rating_by_genre
UNION ALL SELECT 'runtime_corr', 'all', * FROM runtime_rating_corr
UNION ALL SELECT 'runtime_band', * FROM rating_by_runtime_band
UNION ALL SELECT 'cohort_mean', cohort, mean_of_means, n_directors FROM director_cohorts
UNION ALL SELECT 'cohort_stddev', cohort, mean_stddev, n_directors FROM director_cohorts
UNION ALL SELECT 'top_director', nconst, avg_rating, n_movies FROM top_directors
UNION ALL SELECT 'decade', decade::VARCHAR, avg_rating, n_movies FROM rating_by_decade
UNION ALL SELECT 'votes_corr', 'all', * FROM votes_rating_corr
UNION ALL SELECT 'votes_band', * FROM rating_by_votes_band
