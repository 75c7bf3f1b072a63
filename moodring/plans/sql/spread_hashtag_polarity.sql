WITH RECURSIVE
uses AS MATERIALIZED (SELECT post_id, t.hashtag, score FROM post_tags t JOIN scored_posts USING (post_id)),
meetings AS MATERIALIZED (
    SELECT a.hashtag, b.hashtag AS other FROM uses a JOIN uses b USING (post_id) WHERE a.hashtag <> b.hashtag
),
own AS (
    SELECT hashtag, (count(*) FILTER (score > 0) + 1) / (count(*) FILTER (score <> 0) + 2) AS own_share
    FROM uses GROUP BY ALL
),
shares (iteration, hashtag, own_share, spread_share) AS (
    SELECT 0, hashtag, own_share, own_share FROM own
    UNION ALL
    SELECT iteration + 1, hashtag, own_share, coalesce((own_share + around) / 2, own_share)
    FROM shares
    LEFT JOIN (
        SELECT m.hashtag, avg(spread_share) AS around FROM meetings m JOIN shares s ON s.hashtag = other GROUP BY ALL
    ) USING (hashtag)
    WHERE iteration < 10
)
SELECT hashtag, count(DISTINCT other) AS n_neighbours, own_share, spread_share
FROM shares LEFT JOIN meetings USING (hashtag)
WHERE iteration = 10
GROUP BY ALL
