SELECT created_at::DATE AS day, coalesce(nullif(lang, ''), 'und') AS lang, count(*) AS n_posts,
    sum(n_copies - 1)::BIGINT AS n_dropped, count(DISTINCT file_name) AS n_source_files,
    sum(strlen(payload))::BIGINT AS payload_bytes
FROM archive_posts
WHERE is_first
GROUP BY ALL
