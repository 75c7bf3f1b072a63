WITH
edits AS (SELECT * FROM word_list_edits WHERE edit_op IN ('add', 'remove')),
history AS (
    SELECT lang, kind, word, edited_at, edit_id, edit_op FROM edits
    UNION ALL
    SELECT lang, kind, word, '-infinity'::TIMESTAMP, 0, 'add' FROM word_lists
),
in_force AS (
    SELECT row_id, position, list(kind) FILTER (edit_op = 'add') AS kinds
    FROM (
        SELECT * FROM word_uses JOIN history USING (lang, word) WHERE edited_at <= received_at
        QUALIFY row_number() OVER (PARTITION BY row_id, position, kind ORDER BY edited_at DESC, edit_id DESC) = 1
    )
    GROUP BY ALL
),
scores AS (
    SELECT row_id,
        sum(CASE WHEN 'stop' IN kinds THEN 0 WHEN 'pos' IN kinds THEN 1 WHEN 'neg' IN kinds THEN -1 END) AS total
    FROM in_force GROUP BY row_id
)
SELECT post_id, received_at, lang, coalesce(total, 0)::INT AS score,
    (SELECT count(*) FROM edits e WHERE e.lang = d.lang AND e.edited_at <= d.received_at) AS list_version
FROM deliveries d LEFT JOIN scores USING (row_id)
WHERE lang IS NOT NULL
