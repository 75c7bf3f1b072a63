SELECT s.lang, hashtag,
    row_number() OVER (PARTITION BY s.lang, hashtag ORDER BY count(*) DESC, word)::INT AS rank,
    word, count(*) AS n_uses, sum(weight)::BIGINT AS contribution, score_total
FROM (SELECT *, sum(score) OVER (PARTITION BY lang, hashtag)::BIGINT AS score_total FROM scored_tags) s
JOIN word_uses USING (row_id)
WHERE weight <> 0
GROUP BY s.lang, hashtag, word, score_total
QUALIFY rank <= 5
