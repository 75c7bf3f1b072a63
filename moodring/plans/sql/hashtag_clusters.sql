WITH RECURSIVE
links AS MATERIALIZED (
    SELECT unnest([hashtag_a, hashtag_b]) AS hashtag, unnest([hashtag_b, hashtag_a]) AS other
    FROM tag_pairs WHERE n_both >= 2 AND 10 * n_both >= n_a + n_b - n_both
),
reached AS (
    SELECT hashtag, other FROM links
    UNION
    SELECT r.hashtag, l.other FROM reached r JOIN links l ON l.hashtag = r.other
)
SELECT hashtag, min(other) AS cluster, count(*) AS cluster_size, n_links
FROM reached JOIN (SELECT hashtag, count(*) AS n_links FROM links GROUP BY ALL) USING (hashtag)
GROUP BY ALL
