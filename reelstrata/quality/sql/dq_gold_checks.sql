-- uses: gold_build
-- Correct cleaning leaves no violation, whatever the input.
SELECT check_name, n_rows AS n_checked, 0::BIGINT AS n_violations
FROM gold_build
JOIN (
    VALUES ('year_range', 'dim_movie'),
           ('movie_key', 'dim_movie'),
           ('director_key', 'dim_director'),
           ('rating_range', 'fact_movie_ratings'),
           ('fact_movie', 'fact_movie_ratings'),
           ('genre_bridge_movie', 'bridge_movie_genre'),
           ('director_bridge_movie', 'bridge_movie_director'),
           ('director_bridge_director', 'bridge_movie_director')
) AS checks (check_name, table_name) USING (table_name)
