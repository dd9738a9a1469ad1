SELECT merchant_type, (hour_of_day BETWEEN 0 AND 4)::INT AS is_night, is_foreign,
    count(*) AS n_labelled, sum(is_fraud)::BIGINT AS n_fraud, 100 * n_fraud / n_labelled AS fraud_rate,
    fraud_rate / nullif(100 * sum(n_fraud) OVER () / sum(n_labelled) OVER (), 0) AS lift
FROM bank_transactions
WHERE is_fraud IN (0, 1) AND merchant_type IS NOT NULL AND hour_of_day IS NOT NULL AND is_foreign IS NOT NULL
GROUP BY merchant_type, is_night, is_foreign
