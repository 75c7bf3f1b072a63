SELECT *, row_number() OVER (PARTITION BY lang, window_end ORDER BY n_posts DESC, hashtag, score)::INT AS rank
FROM (SELECT lang, window_end, score, hashtag, count(*) AS n_posts FROM by_arrival GROUP BY ALL)
