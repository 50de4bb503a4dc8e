SELECT *
FROM (
    VALUES ('< 1k', 0, 999),
           ('1k–10k', 1000, 9999),
           ('10k–100k', 10000, 99999),
           ('100k+', 100000, 2147483647)
) AS bands (votes_bucket, fewest, most)
