-- uses: features = feature_table, history = score_with_history, serving = scored_ledger
WITH signs AS (
    SELECT transaction_id, 'high_amount' AS pattern FROM features WHERE is_high_amount = 1
    UNION ALL SELECT transaction_id, 'odd_hour' FROM features WHERE hour_of_day BETWEEN 0 AND 4
    UNION ALL SELECT transaction_id, 'foreign' FROM features WHERE is_foreign = 1
    UNION ALL SELECT transaction_id, 'velocity' FROM features WHERE epoch(transaction_dt - prev_txn_dt) <= 600
)
SELECT coalesce(signs.pattern, 'none') AS pattern, count(*) AS n_labelled,
    count(*) FILTER (t.is_fraud = 1) AS n_fraud, 100 * n_fraud / n_labelled AS fraud_rate,
    avg(serving.is_fraud) FILTER (t.is_fraud = 1) AS serving_recall,
    avg(history.pred) FILTER (t.is_fraud = 1) AS history_recall
FROM bank_transactions t
JOIN history USING (transaction_id)
JOIN serving USING (transaction_id)
LEFT JOIN signs USING (transaction_id)
WHERE t.is_fraud IN (0, 1)
GROUP BY 1
