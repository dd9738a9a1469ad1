SELECT date_trunc('month', transaction_dt)::DATE AS month_start,
    count(*) FILTER (is_fraud = 0) AS n_legit, count(*) FILTER (is_fraud = 1) AS n_fraud,
    count(*) - n_legit - n_fraud AS n_unlabelled, 100 * n_fraud / nullif(n_legit + n_fraud, 0) AS fraud_rate,
    avg(amount) FILTER (is_fraud = 0) AS mean_legit_amount, avg(amount) FILTER (is_fraud = 1) AS mean_fraud_amount
FROM bank_transactions
GROUP BY month_start
