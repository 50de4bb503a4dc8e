-- uses: movies_apply_changes, ratings_upsert, silver_names
WITH credits AS (
    SELECT DISTINCT tconst, unnest(string_split(directors, ',')) AS nconst
    FROM title_crew SEMI JOIN movies_apply_changes USING (tconst)
    WHERE directors <> '\N'
),
star AS (
    SELECT 'dim_movie' AS table_name, tconst, primary_title, startYear AS start_year,
           (startYear // 10 * 10)::BIGINT AS decade, runtimeMinutes AS runtime_minutes
    FROM movies_apply_changes
    UNION ALL BY NAME
    SELECT DISTINCT 'dim_director' AS table_name, nconst, primary_name
    FROM credits LEFT JOIN silver_names USING (nconst)
    UNION ALL BY NAME
    SELECT DISTINCT 'bridge_movie_genre' AS table_name, tconst,
           unnest(string_split(genres, ',')) AS genre
    FROM movies_apply_changes
    UNION ALL BY NAME
    SELECT 'bridge_movie_director' AS table_name, * FROM credits
    UNION ALL BY NAME
    SELECT 'fact_movie_ratings' AS table_name, tconst, average_rating, num_votes
    FROM ratings_upsert SEMI JOIN movies_apply_changes USING (tconst)
)
SELECT table_name, tconst, nconst, genre, primary_title, start_year, decade, runtime_minutes,
       primary_name, average_rating, num_votes
FROM star
