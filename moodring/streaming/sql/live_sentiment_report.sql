SELECT lang, window_end, count(*) AS n_pairs, sum(score)::BIGINT AS score_sum,
    format('####{}; {}; {};{}', lang, strftime(window_end, '%y-%m-%d %I:%M:%S'), n_pairs, score_sum) AS line
FROM (SELECT DISTINCT lang, window_end, score, hashtag FROM by_arrival WHERE is_tracked)
GROUP BY lang, window_end
