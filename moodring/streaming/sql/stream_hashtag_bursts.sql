WITH
gaps AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY lang, hashtag ORDER BY received_at) AS gap
    FROM scored_tags
),
bursts AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 300 SECOND) OVER (PARTITION BY lang, hashtag ORDER BY received_at) AS burst
    FROM gaps
)
SELECT lang, hashtag, min(received_at) AS burst_start, max(received_at) AS last_seen, count(*) AS n_posts,
    sum(score)::BIGINT AS score_total
FROM bursts
GROUP BY lang, hashtag, burst
