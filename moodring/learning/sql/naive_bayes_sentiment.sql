SELECT post_id, lang, predicted, confidence
FROM deliveries JOIN classified USING (row_id)
WHERE is_first
