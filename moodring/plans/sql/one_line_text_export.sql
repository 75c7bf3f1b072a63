SELECT post_id, lang, replace(text, chr(10), '') AS flat_text, (length(text) - length(flat_text))::INT AS n_removed
FROM posts
WHERE text IS NOT NULL
