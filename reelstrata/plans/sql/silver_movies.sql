-- uses: typed_titles
SELECT tconst, primaryTitle AS primary_title, year AS startYear, runtime AS runtimeMinutes,
       nullif(genres, '\N') AS genres
FROM typed_titles
WHERE copy_no = 1
  AND (year IS NULL OR year BETWEEN 1874 AND 2027)
  AND (runtime IS NULL OR runtime BETWEEN 1 AND 800)
