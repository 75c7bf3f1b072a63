SELECT lang, kind, count(*) AS n_entries, count(DISTINCT word) AS n_distinct,
    count(DISTINCT word) FILTER (matchable) AS n_matchable,
    count(DISTINCT word) FILTER (matchable AND (kind <> 'stop' AND is_stop OR kind = 'neg' AND is_pos)) AS n_overruled,
    n_matchable - n_overruled AS n_effective
FROM (SELECT *, regexp_full_match(word, '[a-z]+') AS matchable FROM word_lists) JOIN listed USING (lang, word)
WHERE kind IN ('stop', 'pos', 'neg')
GROUP BY lang, kind
