WITH RECURSIVE
reposts AS (
    SELECT d.user_id, d.repost_of_id, d.created_at, coalesce(s.score, 0) AS score
    FROM deliveries d LEFT JOIN scored s USING (row_id)
    WHERE d.is_first AND d.repost_of_id IS NOT NULL
),
accounts AS (
    SELECT user_id, count(DISTINCT repost_of_id) AS n_originals, count(*) AS n_reposts, sum(score) AS score
    FROM reposts GROUP BY ALL
),
links AS (
    SELECT a.user_id, b.user_id AS other
    FROM reposts a
    JOIN reposts b ON a.repost_of_id = b.repost_of_id AND a.user_id <> b.user_id
        AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 60000000
    JOIN accounts x ON x.user_id = a.user_id
    JOIN accounts y ON y.user_id = b.user_id
    GROUP BY a.user_id, b.user_id
    HAVING 10 * count(DISTINCT a.repost_of_id) >= max(greatest(20, x.n_originals, y.n_originals))
),
reached AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other
)
SELECT user_id, group_id, count(*) OVER own AS group_size, n_links, n_reposts,
    (sum(score) OVER own)::BIGINT AS group_score
FROM (SELECT user_id, min(other) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS n_links FROM links GROUP BY ALL) USING (user_id)
JOIN accounts USING (user_id)
WINDOW own AS (PARTITION BY group_id)
