SELECT r.post_id AS reply_id, p.post_id AS parent_id, r.score AS reply_score, p.score AS parent_score,
    CASE sign(r.score * p.score) WHEN 1 THEN 'same' WHEN -1 THEN 'opposite' ELSE 'neutral' END AS stance,
    epoch_us(r.received_at) - epoch_us(p.received_at) AS delay_us
FROM scored_posts r JOIN scored_posts p ON p.post_id = r.reply_to_id AND p.post_id <> r.post_id
WHERE abs(delay_us) <= 1800000000
