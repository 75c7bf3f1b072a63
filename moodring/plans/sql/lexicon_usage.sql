SELECT lang, word, count(post_id) AS n_uses, count(DISTINCT post_id) AS n_posts,
    coalesce(sum(u.weight), 0)::BIGINT AS contribution
FROM listed LEFT JOIN word_uses u USING (lang, word)
WHERE is_pos OR is_neg
GROUP BY ALL
