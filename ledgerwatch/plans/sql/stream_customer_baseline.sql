-- uses: decode_messages
WITH firsts AS (
    SELECT * FROM decode_messages ANTI JOIN bank_transactions USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
)
SELECT customer_id, count(*) AS n_txns, count(*) FILTER (added) AS n_added, count(amount) AS n_amounts,
    avg(amount) AS cust_mean_amount,
    CASE WHEN n_amounts > 1 AND min(amount) = max(amount) THEN 0 ELSE stddev_samp(amount) END AS cust_std_amount
FROM (
    SELECT customer_id, amount, false AS added FROM bank_transactions
    UNION ALL
    SELECT customer_id, amount, true FROM firsts WHERE customer_id IS NOT NULL
)
GROUP BY customer_id
