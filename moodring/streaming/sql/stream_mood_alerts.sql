WITH
timed AS (SELECT lang, date_trunc('minute', received_at) AS minute_start, score FROM scored),
minutes AS (SELECT lang, minute_start, count(*) AS n_posts, avg(score) AS mean_score FROM timed GROUP BY ALL),
bases AS (
    SELECT lang, minute_start + to_minutes(k) AS minute_start, count(*) AS n, avg(score) AS base_mean,
        stddev_pop(score) AS base_sd
    FROM timed, generate_series(1, 60) AS steps (k) GROUP BY ALL
)
SELECT lang, minute_start, n_posts, mean_score, coalesce(n, 0) AS base_posts, base_mean, base_sd,
    CASE WHEN n >= 20 AND base_sd > 0 THEN (mean_score - base_mean) * sqrt(n_posts) / base_sd END AS z,
    CASE WHEN z > 2.576 THEN 'up' WHEN z < -2.576 THEN 'down' ELSE 'none' END AS alert
FROM minutes LEFT JOIN bases USING (lang, minute_start)
