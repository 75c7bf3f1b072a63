WITH
ticks AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 5 SECOND, min(received_at)) + INTERVAL 5 SECOND,
        max(received_at) + INTERVAL 60 SECOND,
        INTERVAL 5 SECOND
    )) AS window_end
    FROM posts
),
titles (lang, title) AS (VALUES ('en', 'English'), ('it', 'Italian sentiment'), ('br', 'Brazilian sentiment')),
pairs AS (SELECT DISTINCT lang, window_end, score, hashtag FROM by_arrival WHERE is_tracked)
SELECT lang, window_end, count(score) AS n_pairs, coalesce(sum(score), 0)::BIGINT AS score_sum,
    format('{} in last 1 min. ({} total):', title, n_pairs) AS header
FROM (SELECT * FROM ticks, titles) LEFT JOIN pairs USING (lang, window_end)
GROUP BY lang, window_end, title
