SELECT post_id, list(u.hashtag ORDER BY position) AS hashtags, count(DISTINCT u.hashtag)::INT AS n_distinct,
    m.hashtag, m.n_uses::INT AS n_uses
FROM tag_uses u JOIN main_tags m USING (row_id)
GROUP BY row_id, post_id, m.hashtag, m.n_uses
