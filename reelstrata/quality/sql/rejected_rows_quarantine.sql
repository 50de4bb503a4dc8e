-- uses: typed_titles, typed_ratings
WITH outcomes (table_name, tconst, reason) AS (
    SELECT 'title_basics', tconst,
           CASE WHEN copy_no > 1 THEN 'duplicate'
                WHEN year NOT BETWEEN 1874 AND 2027 THEN 'bad_year'
                WHEN runtime NOT BETWEEN 1 AND 800 THEN 'bad_runtime' END
    FROM typed_titles
    UNION ALL
    SELECT 'title_ratings', tconst,
           CASE WHEN copy_no > 1 THEN 'duplicate'
                WHEN coalesce(average_rating, -1) NOT BETWEEN 0 AND 10 THEN 'bad_rating'
                WHEN coalesce(num_votes, -1) < 0 THEN 'bad_votes' END
    FROM typed_ratings
)
SELECT *, count(*) AS n_rows FROM outcomes WHERE reason IS NOT NULL GROUP BY ALL
