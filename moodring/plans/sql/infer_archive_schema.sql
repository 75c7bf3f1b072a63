SELECT regexp_replace(substring(node.fullkey, 3), '\[\d+\]', '[]', 'g') AS path,
    CASE WHEN node.type LIKE '%BIGINT' THEN 'integer' WHEN node.type = 'DOUBLE' THEN 'float'
        WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type,
    count(DISTINCT line_id) AS n_lines, min(line_id) AS first_line_id
FROM archive_fields, json_tree(document) AS node
WHERE status NOT IN ('blank', 'malformed') AND node.fullkey <> '$'
GROUP BY ALL
