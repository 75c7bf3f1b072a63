SELECT post_id, lang, n_tokens::INT AS n_tokens, count(*)::INT AS n_words,
    list(word ORDER BY position) FILTER (NOT is_stop) AS words
FROM word_uses
JOIN (SELECT row_id, count(*) AS n_tokens FROM token_uses WHERE token <> '' GROUP BY row_id) USING (row_id)
WHERE lang IS NOT NULL
GROUP BY row_id, post_id, lang, n_tokens
HAVING NOT bool_and(is_stop)
