WITH RECURSIVE
nodes AS MATERIALIZED (
    SELECT d.post_id, d.user_id, s.score,
        CASE WHEN d.reply_to_id < d.post_id AND d.reply_to_id IN (SELECT post_id FROM posts)
            THEN d.reply_to_id END AS parent
    FROM deliveries d LEFT JOIN scored s USING (row_id)
    WHERE d.is_first
),
threads AS (
    SELECT post_id AS root_id, post_id, user_id, score, 0 AS depth FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT root_id, n.post_id, n.user_id, n.score, depth + 1 FROM threads t JOIN nodes n ON n.parent = t.post_id
)
SELECT root_id, count(*) - 1 AS n_replies, max(depth) AS max_depth, count(DISTINCT user_id) AS n_authors,
    max(score) FILTER (depth = 0) AS root_score, count(score) FILTER (depth > 0) AS n_scored,
    avg(score) FILTER (depth > 0) AS mean_reply_score
FROM threads
GROUP BY root_id
HAVING count(*) > 1
