-- uses: typed_titles, typed_ratings
WITH numbers (column_name, raw_value, number, low, high) AS (
    SELECT 'startYear', startYear, year, 1874, 2027 FROM typed_titles
    UNION ALL SELECT 'runtimeMinutes', runtimeMinutes, runtime, 1, 800 FROM typed_titles
    UNION ALL SELECT 'averageRating', averageRating, average_rating, 0, 10 FROM typed_ratings
    UNION ALL SELECT 'numVotes', numVotes, num_votes, 0, NULL FROM typed_ratings
)
SELECT column_name, raw_value,
       CASE WHEN number IS NULL THEN 'unreadable'
            WHEN number < low THEN 'too_low'
            WHEN number > high THEN 'too_high' END AS problem,
       count(*) AS n_rows
FROM numbers
WHERE raw_value <> '\N' AND problem IS NOT NULL
GROUP BY ALL
