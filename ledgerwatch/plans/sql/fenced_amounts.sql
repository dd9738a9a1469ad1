-- The rows of the box plots, each with its class's quartiles and fences and the side on which it lies outside.
SELECT transaction_id, customer_id, is_fraud, amount,
    quantile_cont(amount, 0.25) OVER class AS q1, quantile_cont(amount, 0.5) OVER class AS median,
    quantile_cont(amount, 0.75) OVER class AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
    CASE WHEN amount < low_fence - 1e-6 THEN 'low' WHEN amount > high_fence + 1e-6 THEN 'high' END AS side
FROM bank_transactions
WHERE is_fraud IN (0, 1) AND amount < 5000
WINDOW class AS (PARTITION BY is_fraud)
