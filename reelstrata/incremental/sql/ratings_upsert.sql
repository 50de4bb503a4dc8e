-- uses: silver_ratings, valid_updates
SELECT *
FROM (SELECT * FROM valid_updates UNION ALL SELECT *, NULL FROM silver_ratings)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY updated_at DESC NULLS LAST) = 1
