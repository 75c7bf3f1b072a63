SELECT lang, kind, word, was_listed IS NULL AS is_new, edit_id AS last_edit_id, edited_at
FROM (SELECT DISTINCT lang, kind, word, true AS was_listed FROM word_lists)
FULL JOIN (
    SELECT * FROM word_list_edits WHERE edit_op IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY lang, kind, word ORDER BY edited_at DESC, edit_id DESC) = 1
) USING (lang, kind, word)
WHERE edit_op IS DISTINCT FROM 'remove'
