SELECT post_id, lang, count(*)::INT AS n_words,
    sum(CASE WHEN 'pos' IN kinds THEN 1 WHEN 'neg' IN kinds THEN -1 ELSE 0 END)::INT AS score
FROM word_uses
LEFT JOIN (SELECT lang, word, list(kind) AS kinds FROM large_word_lists GROUP BY ALL) USING (lang, word)
WHERE lang IS NOT NULL AND NOT coalesce('stop' IN kinds, false)
GROUP BY row_id, post_id, lang
HAVING score <> 0
