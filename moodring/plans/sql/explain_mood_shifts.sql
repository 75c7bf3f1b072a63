WITH
hours AS (
    SELECT lang, date_trunc('hour', created_at) AS hour_start, count(*) AS n, avg(score) AS mood
    FROM scored_posts GROUP BY ALL
),
uses AS (
    SELECT lang, date_trunc('hour', created_at) + to_hours(back) AS hour_start, word, weight AS polarity,
        count(*) FILTER (back = 0) AS n_uses, count(*) FILTER (back = 1) AS n_before
    FROM word_uses, (VALUES (0), (1)) AS steps (back)
    WHERE is_first AND weight <> 0
    GROUP BY ALL
)
SELECT u.*, polarity * (n_uses * b.n - n_before * h.n) / (h.n * b.n) AS shift,
    (row_number() OVER (
        PARTITION BY u.lang, u.hour_start ORDER BY abs(n_uses * b.n - n_before * h.n) DESC, word
    ))::INT AS rank,
    h.mood - b.mood AS mood_change
FROM uses u
JOIN hours h ON h.lang = u.lang AND h.hour_start = u.hour_start
JOIN hours b ON b.lang = u.lang AND b.hour_start = u.hour_start - INTERVAL 1 HOUR
