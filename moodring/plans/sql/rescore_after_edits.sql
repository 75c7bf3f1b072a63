WITH
last_edits AS (
    SELECT * FROM word_list_edits WHERE edit_op IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY lang, kind, word ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
    SELECT lang, word, list(kind) AS kinds
    FROM word_lists FULL JOIN last_edits USING (lang, kind, word)
    WHERE edit_op IS DISTINCT FROM 'remove'
    GROUP BY ALL
),
rescored AS (
    SELECT row_id,
        sum(CASE WHEN 'stop' IN kinds THEN 0 WHEN 'pos' IN kinds THEN 1 WHEN 'neg' IN kinds THEN -1 END) AS total
    FROM word_uses JOIN edited USING (lang, word) GROUP BY row_id
)
SELECT post_id, lang, score AS old_score, coalesce(total, 0)::INT AS new_score,
    sign(old_score) <> sign(new_score) AS sign_changed
FROM scored_posts LEFT JOIN rescored USING (row_id)
WHERE old_score <> new_score
