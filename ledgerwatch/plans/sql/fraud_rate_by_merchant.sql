SELECT merchant_type, count(*) AS n_labelled, sum(is_fraud)::BIGINT AS n_fraud,
    100 * n_fraud / n_labelled AS fraud_rate, (fraud_rate > 5)::INT AS high_risk,
    row_number() OVER (ORDER BY fraud_rate, merchant_type)::INT AS rate_rank
FROM bank_transactions
WHERE is_fraud IN (0, 1) AND merchant_type IS NOT NULL
GROUP BY merchant_type
