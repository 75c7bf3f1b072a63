SELECT coalesce(feed_lang, 'und') AS lang, time_bucket(INTERVAL 5 SECOND, received_at) + step AS window_end,
    count(*) AS n_rows, count(*) FILTER (is_tracked) AS n_tracked, count(repost_of_id) AS n_reposts
FROM deliveries, minute_steps
GROUP BY ALL
