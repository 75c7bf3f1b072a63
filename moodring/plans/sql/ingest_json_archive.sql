SELECT line_id, status, post_id, created_at, user_id, lang, text, repost_of_id, country_code
FROM archive_fields LEFT JOIN archive_posts USING (line_id)
