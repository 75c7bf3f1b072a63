SELECT lang, window_end,
    format('####{}; {}; {};{}', lang, strftime(window_end, '%y-%m-%d %I:%M:%S'), count(*), sum(score)::BIGINT) AS line
FROM (SELECT DISTINCT lang, window_end, score, hashtag FROM by_arrival WHERE is_tracked)
GROUP BY lang, window_end
