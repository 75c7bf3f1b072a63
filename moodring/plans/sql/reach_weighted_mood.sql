SELECT lang, hour_start, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors, avg(score) AS mean_by_post,
    sum(score / n_by_author) / n_authors AS mean_by_author,
    sum(score * reach) / nullif(sum(reach), 0) AS mean_by_reach
FROM (
    SELECT *, date_trunc('hour', created_at) AS hour_start, greatest(followers, 0)::BIGINT AS reach,
        count(*) OVER (PARTITION BY lang, hour_start, user_id) AS n_by_author
    FROM scored_posts
)
GROUP BY lang, hour_start
