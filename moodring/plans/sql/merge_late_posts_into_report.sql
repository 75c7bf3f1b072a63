SELECT lang, window_end, count(*) AS n_pairs, sum(score)::BIGINT AS score_sum,
    CASE WHEN bool_and(only_late) THEN 'inserted' WHEN bool_or(only_late) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT lang, window_end, score, hashtag, bool_and(is_late) AS only_late FROM by_writing GROUP BY ALL)
GROUP BY ALL
