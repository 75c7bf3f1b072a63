SELECT lang, hashtag, last_seen, sum(weight) AS activity,
    coalesce(sum(weight * score) FILTER (score > 0), 0) AS positive_mass,
    coalesce(sum(-weight * score) FILTER (score < 0), 0) AS negative_mass
FROM (
    SELECT *, max(received_at) OVER (PARTITION BY lang, hashtag) AS last_seen,
        pow(0.5, (epoch_us(last_seen) - epoch_us(received_at)) / 3.6e9) AS weight
    FROM scored_tags
)
GROUP BY ALL
