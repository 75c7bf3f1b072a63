SELECT *, n_both * (SELECT count(DISTINCT post_id) FROM post_tags) / (n_a * n_b) AS lift
FROM tag_pairs
WHERE n_both >= 2
