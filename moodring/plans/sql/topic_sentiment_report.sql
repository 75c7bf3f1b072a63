WITH topics AS (
    SELECT DISTINCT row_id, topic
    FROM (SELECT row_id, lower(text) AS lowered FROM scored_tags)
    JOIN track_terms ON term <> '' AND contains(lowered, lower(term))
)
SELECT topic, lang, window_end, sum(n)::BIGINT AS n_posts, count(*) AS n_pairs, sum(score)::BIGINT AS score_sum
FROM (
    SELECT topic, lang, window_end, score, hashtag, count(*) AS n
    FROM by_arrival JOIN topics USING (row_id) GROUP BY ALL
)
GROUP BY ALL
