SELECT lang, hashtag, count(*) FILTER (score > 0) AS n_positive, count(*) FILTER (score < 0) AS n_negative,
    sum(score)::BIGINT AS score_total, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM scored_tags
GROUP BY ALL
