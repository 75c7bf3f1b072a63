SELECT lang, date_trunc('minute', received_at) AS minute_start, count(*) FILTER (predicted = 'positive') AS n_positive,
    count(*) FILTER (predicted = 'neutral') AS n_neutral, count(*) FILTER (predicted = 'negative') AS n_negative
FROM deliveries JOIN classified USING (row_id)
GROUP BY ALL
