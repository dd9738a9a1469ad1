SELECT is_fraud, count(*) AS n, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
    min(amount) AS min_amount, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
    quantile_cont(amount, 0.75) AS q3, max(amount) AS max_amount
FROM bank_transactions
WHERE is_fraud IN (0, 1) AND amount IS NOT NULL
GROUP BY is_fraud
