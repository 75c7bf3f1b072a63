SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows, count(*) FILTER (is_first) AS n_new_posts,
    count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS n_no_text, count(*) FILTER (lang IS NULL) AS n_other_lang,
    count(*) FILTER (is_late) AS n_late, count(*) FILTER (received_at < created_at) AS n_early,
    max(nullif(gap, 0)) AS longest_silence_us
FROM (SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (ORDER BY received_at) AS gap FROM deliveries)
GROUP BY ALL
