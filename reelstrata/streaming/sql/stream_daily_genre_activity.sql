-- uses: stream_distinct_updates, silver_genre_bridge
SELECT updated_at::DATE AS update_day, genre, count(*) AS n_updates, max(num_votes) AS max_votes,
       (sum(micros) // count(*) + 5000) // 10000 / 100 AS avg_rating
FROM (SELECT *, round(average_rating * 1000000)::BIGINT AS micros FROM stream_distinct_updates)
JOIN silver_genre_bridge USING (tconst)
GROUP BY update_day, genre
