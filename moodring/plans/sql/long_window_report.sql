SELECT lang, window_end, sum(n)::BIGINT AS n_posts, count(*) AS n_pairs, sum(score)::BIGINT AS score_sum
FROM (
    SELECT lang, time_bucket(INTERVAL 5 SECOND, received_at) + to_seconds(5 * k) AS window_end,
        score, hashtag, count(*) AS n
    FROM scored_tags, generate_series(1, 720) AS steps (k)
    GROUP BY ALL
)
GROUP BY ALL
