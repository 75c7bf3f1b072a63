SELECT
    CASE grouping(lang, day, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'lang' ELSE 'all' END AS level,
    lang, day, hour, count(*) AS n_posts, count(*) FILTER (score > 0) AS n_positive,
    count(*) FILTER (score = 0) AS n_neutral, count(*) FILTER (score < 0) AS n_negative,
    avg(score) AS mean_score, count(DISTINCT user_id) AS n_authors
FROM (SELECT *, created_at::DATE AS day, hour(created_at)::INT AS hour FROM scored_posts)
GROUP BY ROLLUP (lang, day, hour)
HAVING count(*) > 0
