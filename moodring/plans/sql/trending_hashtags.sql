WITH hourly AS (
    SELECT lang, date_trunc('hour', created_at) AS hour_start, t.hashtag, count(*) AS n_posts, avg(score) AS mean_score
    FROM post_tags t JOIN scored_posts USING (post_id) GROUP BY ALL
)
SELECT lang, hour_start,
    row_number() OVER (PARTITION BY lang, hour_start ORDER BY growth DESC, n_posts DESC, hashtag)::INT AS rank,
    hashtag, n_posts, n_before, growth, mean_score
FROM (
    SELECT now.*, coalesce(earlier.n_posts, 0) AS n_before, (now.n_posts + 1) / (n_before + 1) AS growth
    FROM hourly now
    LEFT JOIN hourly earlier ON earlier.lang = now.lang AND earlier.hashtag = now.hashtag
        AND earlier.hour_start = now.hour_start - INTERVAL 1 HOUR
)
WHERE n_posts >= 3 AND n_posts > n_before
QUALIFY rank <= 10
