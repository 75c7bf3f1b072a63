SELECT *, n_uses / sum(n_uses) OVER (PARTITION BY lang) AS share
FROM (
    SELECT coalesce(feed_lang, 'und') AS lang, word, count(*) AS n_uses, count(DISTINCT post_id) AS n_posts
    FROM word_uses GROUP BY ALL
)
