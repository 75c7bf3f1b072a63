SELECT lang, window_end, count(*) AS n_pairs, sum(score)::BIGINT AS score_sum
FROM (SELECT DISTINCT lang, window_end, score, hashtag FROM by_arrival WHERE is_tracked)
GROUP BY ALL
