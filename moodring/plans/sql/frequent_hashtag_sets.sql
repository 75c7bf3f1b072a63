WITH RECURSIVE
original_tags AS (SELECT DISTINCT post_id, hashtag FROM tag_uses WHERE is_first AND repost_of_id IS NULL),
total AS (SELECT count(DISTINCT post_id) AS n, greatest(3, ceil(n / 2000)) AS needed FROM original_tags),
common AS MATERIALIZED (
    SELECT post_id, hashtag FROM original_tags, total QUALIFY count(*) OVER (PARTITION BY hashtag) >= needed
),
subsets AS (
    SELECT post_id, hashtag AS hashtags, hashtag AS largest, 1 AS set_size FROM common
    UNION ALL
    SELECT post_id, hashtags || ' ' || hashtag, hashtag, set_size + 1
    FROM subsets JOIN common USING (post_id)
    WHERE hashtag > largest AND set_size < 4
)
SELECT hashtags, set_size, count(*) AS n_posts, count(*) / n AS support
FROM subsets, total
WHERE set_size >= 2
GROUP BY hashtags, set_size, n, needed
HAVING count(*) >= needed
