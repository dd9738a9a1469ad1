-- uses: m = scored_messages
SELECT received_at::DATE AS received_date,
    count(*) FILTER (t.is_fraud = 0 AND m.is_fraud = 0) AS tn,
    count(*) FILTER (t.is_fraud = 0 AND m.is_fraud = 1) AS fp,
    count(*) FILTER (t.is_fraud = 1 AND m.is_fraud = 0) AS fn,
    count(*) FILTER (t.is_fraud = 1 AND m.is_fraud = 1) AS tp,
    count(*) FILTER (t.is_fraud IS NULL) AS n_unknown,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM m LEFT JOIN bank_transactions t USING (transaction_id)
GROUP BY received_date
