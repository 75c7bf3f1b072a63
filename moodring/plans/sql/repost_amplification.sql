SELECT original_id, sum(n)::BIGINT AS n_reposts, count(*) AS n_reposters, sum(most_followers)::BIGINT AS reach,
    max(last_at) AS last_repost_at, lang, score
FROM (
    SELECT repost_of_id AS original_id, count(*) AS n, coalesce(max(followers), 0) AS most_followers,
        max(created_at) AS last_at
    FROM deliveries WHERE is_first AND repost_of_id IS NOT NULL GROUP BY repost_of_id, user_id
)
LEFT JOIN scored_posts ON post_id = original_id
GROUP BY ALL
