SELECT DISTINCT post_id, received_at, created_at, user_id, lang, text
FROM posts p
WHERE NOT EXISTS (
    SELECT 1 FROM posts earlier
    WHERE earlier.post_id = p.post_id AND earlier.received_at < p.received_at
        AND earlier.received_at >= p.received_at - INTERVAL 3600 SECOND
)
