SELECT post_id, lang, score, hashtag, min(received_at) OVER post AS first_received_at,
    max(received_at) OVER post AS last_received_at, count(*) OVER post AS n_deliveries
FROM scored
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
