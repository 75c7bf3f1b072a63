WITH
mornings AS (
    SELECT *, printed - to_hours(CASE WHEN hour(printed) = 12 THEN 12 ELSE 0 END) AS morning, printed::DATE AS day
    FROM report_lines LEFT JOIN capture_runs USING (run_id)
),
steps AS (
    SELECT *, morning < started_at
        OR morning < lag(morning) OVER (PARTITION BY run_id, lang, day ORDER BY line_no) AS steps_back
    FROM mornings
),
times AS (
    SELECT *, morning + to_hours(
        CASE WHEN bool_or(steps_back) OVER (PARTITION BY run_id, lang, day ORDER BY line_no) THEN 12 ELSE 0 END
    ) AS reported_at
    FROM steps
)
SELECT run_id, line_no, lang, reported_at,
    date_diff('second', lag(reported_at) OVER (PARTITION BY run_id, lang ORDER BY line_no), reported_at) AS gap_seconds,
    greatest(round(gap_seconds / 5) - 1, 0)::BIGINT AS n_skipped
FROM times
