WITH ranked AS (
    SELECT model, merchant_type, label, score,
        rank() OVER (PARTITION BY model, merchant_type ORDER BY score)
            + (count(*) OVER (PARTITION BY model, merchant_type, score) - 1) / 2 AS midrank
    FROM logged_scores JOIN bank_transactions USING (transaction_id)
    WHERE label IS NOT NULL AND score IS NOT NULL AND merchant_type IS NOT NULL
)
SELECT model, merchant_type, count(*) AS n, sum(label)::BIGINT AS n_fraud,
    (sum(midrank * label) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * (n - n_fraud), 0) AS auc,
    avg((score >= 0.4)::INT) FILTER (label = 1) AS recall,
    avg((score >= 0.4)::INT) FILTER (label = 0) AS false_alarm_rate
FROM ranked
GROUP BY model, merchant_type
