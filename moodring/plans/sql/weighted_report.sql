SELECT lang, window_end, sum(n)::BIGINT AS n_posts, sum(n * score)::BIGINT AS weighted_score,
    count(*) AS n_pairs, sum(score)::BIGINT AS score_sum
FROM (SELECT lang, window_end, score, hashtag, count(*) AS n FROM by_arrival GROUP BY ALL)
GROUP BY ALL
