SELECT is_foreign, count(*) FILTER (is_fraud = 0) AS n_legit, count(*) FILTER (is_fraud = 1) AS n_fraud
FROM bank_transactions
WHERE is_fraud IN (0, 1) AND is_foreign IS NOT NULL
GROUP BY is_foreign
