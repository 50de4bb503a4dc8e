-- uses: typed_updates
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, outcome, count(*) AS n_rows
FROM typed_updates
GROUP BY ALL
