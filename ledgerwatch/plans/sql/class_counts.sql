SELECT is_fraud, count(*) AS n FROM bank_transactions WHERE is_fraud IN (0, 1) GROUP BY is_fraud
