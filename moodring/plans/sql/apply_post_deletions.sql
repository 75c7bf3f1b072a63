SELECT post_id, created_at, user_id, feed_lang AS lang, text,
    coalesce(repost_of_id IN (SELECT post_id FROM post_deletions), false) AS original_deleted
FROM deliveries
WHERE is_first AND post_id NOT IN (SELECT post_id FROM post_deletions)
