-- uses: silver_movies
SELECT DISTINCT tconst, unnest(string_split(directors, ',')) AS nconst
FROM title_crew SEMI JOIN silver_movies USING (tconst)
WHERE directors <> '\N'
