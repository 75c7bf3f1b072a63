SELECT batch_end, format('tweets-{}.json', epoch_ms(batch_end)) AS batch_name, count(*) AS n_lines,
    count(DISTINCT post_id) AS n_posts, min(post_id) AS min_post_id, max(post_id) AS max_post_id
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS batch_end FROM deliveries)
WHERE is_tracked
GROUP BY batch_end
