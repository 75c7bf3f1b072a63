WITH
moods AS (
    SELECT lang, time_bucket(INTERVAL 10 MINUTE, created_at) AS start, avg(score) AS mood
    FROM scored_posts GROUP BY ALL
),
comparisons AS (
    SELECT lang_a, lang_b, lag::INT AS lag_minutes
    FROM (VALUES ('br', 'en'), ('br', 'it'), ('en', 'it')) AS pairs (lang_a, lang_b),
        generate_series(-60, 60, 10) AS lags (lag)
),
paired AS (
    SELECT c.*, a.mood AS mood_a, b.mood AS mood_b
    FROM comparisons c
    JOIN moods a ON a.lang = lang_a
    JOIN moods b ON b.lang = lang_b AND b.start = a.start + to_minutes(lag_minutes)
)
SELECT lang_a, lang_b, lag_minutes, count(mood_a) AS n_intervals,
    CASE WHEN n_intervals >= 3 AND count(DISTINCT mood_a) > 1 AND count(DISTINCT mood_b) > 1
        THEN corr(mood_a, mood_b) END AS correlation
FROM comparisons LEFT JOIN paired USING (lang_a, lang_b, lag_minutes)
GROUP BY lang_a, lang_b, lag_minutes
