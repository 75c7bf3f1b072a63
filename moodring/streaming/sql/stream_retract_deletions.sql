SELECT lang, hashtag,
    count(*) FILTER (notified_at IS NULL) AS n_standing,
    count(*) FILTER (notified_at > received_at) AS n_retracted,
    count(*) FILTER (notified_at <= received_at) AS n_blocked,
    coalesce(sum(score) FILTER (notified_at IS NULL), 0)::BIGINT AS standing_score,
    coalesce(sum(score) FILTER (notified_at > received_at), 0)::BIGINT AS retracted_score
FROM scored_tags
LEFT JOIN (SELECT post_id, min(notified_at) AS notified_at FROM post_deletions GROUP BY ALL) USING (post_id)
WHERE is_first
GROUP BY ALL
