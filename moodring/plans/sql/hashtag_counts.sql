SELECT coalesce(feed_lang, 'und') AS lang, hashtag, count(*) AS n_uses, count(DISTINCT post_id) AS n_posts,
    count(DISTINCT user_id) AS n_authors, min(created_at) AS first_used, max(created_at) AS last_used
FROM tag_uses
GROUP BY ALL
