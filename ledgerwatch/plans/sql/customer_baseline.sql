SELECT customer_id, count(*) AS n_txns, count(amount) AS n_amounts, avg(amount::DECIMAL(18, 2)) AS cust_mean_amount,
    CASE WHEN n_amounts > 1 AND min(amount) = max(amount) THEN 0 ELSE stddev_samp(amount) END AS cust_std_amount
FROM bank_transactions
GROUP BY customer_id
