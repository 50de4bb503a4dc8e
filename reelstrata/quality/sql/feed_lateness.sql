WITH delays (feed, seconds) AS (
    SELECT 'rating_updates', (epoch_us(received_at) - epoch_us(updated_at)) / 1e6
    FROM rating_updates
    UNION ALL
    SELECT 'title_changes', (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 FROM title_changes
)
SELECT feed,
       CASE WHEN seconds IS NULL THEN 'no time'
            WHEN seconds < 0 THEN 'early'
            WHEN seconds <= 60 THEN 'within a minute'
            WHEN seconds <= 3600 THEN 'within an hour'
            WHEN seconds <= 86400 THEN 'within a day'
            WHEN seconds <= 604800 THEN 'within a week'
            ELSE 'later' END AS arrival,
       count(*) AS n_rows, max(seconds) / 3600 AS max_delay_hours
FROM delays
GROUP BY feed, arrival
