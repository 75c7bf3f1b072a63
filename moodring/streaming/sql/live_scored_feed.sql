SELECT post_id, received_at, lang, score, label, preview, format('[ {:>2} ] {}', score, preview) AS line
FROM scored
WHERE is_tracked AND n_words > 0
