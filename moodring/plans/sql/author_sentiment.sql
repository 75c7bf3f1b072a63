WITH
runs AS (
    SELECT user_id, label, run, count(*) AS length
    FROM (
        SELECT user_id, label,
            row_number() OVER (PARTITION BY user_id ORDER BY created_at, post_id)
            - row_number() OVER (PARTITION BY user_id, label ORDER BY created_at, post_id) AS run
        FROM scored_posts WHERE score <> 0
    )
    GROUP BY ALL
),
changes AS (
    SELECT user_id, count(*) - 1 AS flips, max(length) FILTER (label = 'negative') AS longest FROM runs GROUP BY ALL
)
SELECT user_id, count(*) AS n_posts, count(*) FILTER (score > 0) AS n_positive,
    count(*) FILTER (score < 0) AS n_negative, avg(score) AS mean_score, coalesce(max(flips), 0) AS n_flips,
    coalesce(max(longest), 0) AS longest_negative_run, count(DISTINCT client_app) AS n_apps
FROM scored_posts LEFT JOIN changes USING (user_id)
GROUP BY user_id
