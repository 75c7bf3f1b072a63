SELECT run_id, line_no, site, lang IS NOT NULL AS is_valid, lang, printed_time, n_pairs, score_sum
FROM marked_lines LEFT JOIN report_lines USING (run_id, line_no) LEFT JOIN capture_runs USING (run_id)
