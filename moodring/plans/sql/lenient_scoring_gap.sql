WITH lenient AS (
    SELECT row_id, sum(weight) AS lenient_score
    FROM (SELECT row_id, lang, unnest(regexp_extract_all(lower(text), '[\pL\pM''-]+')) AS word FROM deliveries)
    JOIN listed USING (lang, word)
    GROUP BY row_id
)
SELECT lang, label AS strict_label,
    CASE WHEN lenient_score > 0 THEN 'positive' WHEN lenient_score < 0 THEN 'negative' ELSE 'neutral' END
        AS lenient_label,
    count(*) AS n_rows, sum(score)::BIGINT AS strict_total, coalesce(sum(lenient_score), 0)::BIGINT AS lenient_total
FROM scored LEFT JOIN lenient USING (row_id)
GROUP BY ALL
