-- uses: rated_films
WITH measures (measure, percentiles, n_values) AS (
    SELECT 'num_votes', quantile_disc(num_votes::DOUBLE, [0.01, 0.25, 0.5, 0.75, 0.99]), count(*)
    FROM rated_films
    UNION ALL
    SELECT 'average_rating', quantile_disc(average_rating, [0.01, 0.25, 0.5, 0.75, 0.99]), count(*)
    FROM rated_films
    UNION ALL
    SELECT 'runtime_minutes', quantile_disc(runtime_minutes::DOUBLE, [0.01, 0.25, 0.5, 0.75, 0.99]),
           count(runtime_minutes)
    FROM rated_films
)
SELECT measure, unnest([1, 25, 50, 75, 99]) AS pct, unnest(percentiles) AS value, n_values
FROM measures
