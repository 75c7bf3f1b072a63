SELECT lang, date_trunc('hour', created_at) AS hour_start, label AS side,
    row_number() OVER (PARTITION BY lang, hour_start, side ORDER BY abs(score) DESC, post_id)::INT AS rank,
    post_id, score, preview
FROM scored_posts
WHERE repost_of_id IS NULL AND score <> 0
QUALIFY rank <= 5
