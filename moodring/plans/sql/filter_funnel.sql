SELECT coalesce(d.lang, 'other') AS lang_group, count(*) AS n_rows, count(*) FILTER (d.is_tracked) AS n_tracked,
    count(*) FILTER (d.is_tracked AND n_words > 0) AS n_with_words,
    count(*) FILTER (d.is_tracked AND score <> 0) AS n_non_neutral,
    count(hashtag) FILTER (d.is_tracked AND score <> 0) AS n_tagged
FROM deliveries d LEFT JOIN scored USING (row_id)
GROUP BY ALL
