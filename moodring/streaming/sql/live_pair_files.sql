SELECT lang, window_end, score, hashtag, count(*) AS n_posts,
    format('({},{},{})', strftime(window_end, '%y-%m-%d %I:%M:%S'), 2 * n_posts, 2 * score) AS line
FROM by_arrival
WHERE is_tracked
GROUP BY lang, window_end, score, hashtag
