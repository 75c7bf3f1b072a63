SELECT run_id, lang, site, count(*) AS n_reports,
    min(n_pairs) AS min_pairs, avg(n_pairs) AS mean_pairs, max(n_pairs) AS max_pairs,
    min(score_sum) AS min_score, avg(score_sum) AS mean_score, max(score_sum) AS max_score,
    sum(sum(n_pairs)) OVER same_site / sum(count(*)) OVER same_site AS site_mean_pairs,
    sum(sum(score_sum)) OVER same_site / sum(count(*)) OVER same_site AS site_mean_score
FROM (
    SELECT DISTINCT run_id, line, lang, n_pairs, score_sum, coalesce(site, 'unknown') AS site
    FROM report_lines LEFT JOIN capture_runs USING (run_id)
)
GROUP BY run_id, lang, site
WINDOW same_site AS (PARTITION BY site, lang)
