SELECT merchant_type, merchant_risk_score, count(transaction_id) AS n_rows, count(is_fraud) AS n_labelled,
    count(*) FILTER (is_fraud = 1) AS n_fraud, 100 * n_fraud / nullif(n_labelled, 0) AS fraud_rate,
    CASE WHEN n_rows = 0 THEN 'unused' WHEN merchant_risk_score IS NULL THEN 'unrated' ELSE 'rated' END AS status
FROM bank_transactions FULL JOIN merchant_ratings USING (merchant_type)
WHERE merchant_type IS NOT NULL
GROUP BY merchant_type, merchant_risk_score
