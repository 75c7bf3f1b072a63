SELECT post_id, topic, count(DISTINCT lower(term))::INT AS n_terms, min(term_id) AS first_term_id
FROM (SELECT post_id, lower(text) AS lowered FROM deliveries WHERE is_first)
JOIN track_terms ON term <> '' AND contains(lowered, lower(term))
GROUP BY ALL
