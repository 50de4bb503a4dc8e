-- uses: gold_dim_movie, gold_fact_ratings
-- With ratings in millionths, `(sum(micros) // count(*) + 5000) // 10000 / 100` is their exact
-- mean, rounded half up to two digits.
SELECT *, round(average_rating * 1000000)::BIGINT AS micros
FROM gold_dim_movie JOIN gold_fact_ratings USING (tconst)
