-- uses: director_stats
WITH directors AS (
    SELECT if(n_movies >= 5, 'prolific', 'occasional') AS cohort,
           round(avg_rating * 1000)::BIGINT AS mean, round(stddev_rating * 1000)::BIGINT AS spread
    FROM director_stats
)
SELECT cohort, (sum(mean) // count(mean) + 5) // 10 / 100 AS mean_of_means,
       (sum(spread) // count(spread) + 5) // 10 / 100 AS mean_stddev, count(mean) AS n_directors
FROM (VALUES ('prolific'), ('occasional')) AS cohorts (cohort) LEFT JOIN directors USING (cohort)
GROUP BY cohort
