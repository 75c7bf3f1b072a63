SELECT *,
    n_posts / sum(n_posts) OVER (PARTITION BY lang, gold) AS share_of_gold,
    n_posts / sum(n_posts) OVER (PARTITION BY lang, predicted) AS share_of_predicted
FROM (
    SELECT lang, gold, label AS predicted, count(*) AS n_posts FROM scored_posts JOIN golds USING (post_id) GROUP BY ALL
)
