SELECT lang, window_end,
    row_number() OVER (PARTITION BY lang, window_end ORDER BY n_posts DESC, hashtag, score)::INT AS rank,
    score, hashtag, n_posts, count(*) OVER (PARTITION BY lang, window_end) AS n_pairs,
    format('Score: {} ( {} tweets) - Hashtag: {}', score, n_posts, hashtag) AS line
FROM (SELECT lang, window_end, score, hashtag, count(*) AS n_posts FROM by_arrival WHERE is_tracked GROUP BY ALL)
QUALIFY rank <= CASE lang WHEN 'en' THEN 100 ELSE 10 END
