SELECT lang, window_end, sum(n)::BIGINT AS n_posts, count(*) AS n_pairs, sum(score)::BIGINT AS score_sum
FROM (SELECT lang, window_end, score, hashtag, count(*) AS n FROM by_writing WHERE NOT is_late GROUP BY ALL)
GROUP BY ALL
