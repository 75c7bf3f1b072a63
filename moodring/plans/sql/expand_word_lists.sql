WITH opinions AS (
    SELECT row_id, score,
        count(*) FILTER (score > 0) OVER (PARTITION BY lang) AS p,
        count(*) FILTER (score < 0) OVER (PARTITION BY lang) AS n
    FROM scored_posts WHERE repost_of_id IS NULL
)
SELECT lang, word, CASE WHEN ratio >= 2 THEN 'pos' ELSE 'neg' END AS kind, n_positive, n_negative, ratio
FROM (
    SELECT lang, word, count(DISTINCT row_id) FILTER (score > 0) AS n_positive,
        count(DISTINCT row_id) FILTER (score < 0) AS n_negative,
        ((n_positive + 1) * (n + 2)) / ((n_negative + 1) * (p + 2)) AS ratio
    FROM opinions JOIN word_uses USING (row_id)
    WHERE weight IS NULL
    GROUP BY lang, word, p, n
)
WHERE n_positive + n_negative >= 10 AND (ratio >= 2 OR ratio <= 0.5)
