-- uses: rated_films
SELECT *,
       CASE WHEN runtime_minutes < 60 THEN '< 60 min'
            WHEN runtime_minutes < 90 THEN '60–89 min'
            WHEN runtime_minutes < 120 THEN '90–119 min'
            WHEN runtime_minutes < 150 THEN '120–149 min'
            WHEN runtime_minutes >= 150 THEN '150+ min' END AS runtime_band
FROM rated_films
WHERE num_votes >= 1000
