SELECT t.hashtag,
    count(*) FILTER (lang = 'en') AS n_en, count(*) FILTER (lang = 'it') AS n_it, count(*) FILTER (lang = 'br') AS n_br,
    avg(score) FILTER (lang = 'en') AS mean_en, avg(score) FILTER (lang = 'it') AS mean_it,
    avg(score) FILTER (lang = 'br') AS mean_br,
    2 * least(count(*) FILTER (score > 0), count(*) FILTER (score < 0))
    / nullif(count(*) FILTER (score <> 0), 0) AS controversy
FROM post_tags t JOIN scored_posts USING (post_id)
GROUP BY t.hashtag
