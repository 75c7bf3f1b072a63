SELECT post_id, created_at, text,
    any_value(node.atom ->> '$') FILTER (node.fullkey = '$.user.screenName' AND node.type = 'VARCHAR') AS screen_name,
    any_value(node.atom ->> '$') FILTER (node.fullkey = '$.retweetedStatus.text' AND node.type = 'VARCHAR')
        AS original_text,
    list(node.key ORDER BY node.key) FILTER (node.path = '$' AND node.fullkey <> '$' AND node.type <> 'NULL')
        AS field_names,
    (count(*) FILTER (node.type NOT IN ('NULL', 'OBJECT', 'ARRAY')))::INT AS n_values
FROM archive_posts, json_tree(payload) AS node
WHERE contains(lower(text), 'covid')
GROUP BY line_id, post_id, created_at, text
