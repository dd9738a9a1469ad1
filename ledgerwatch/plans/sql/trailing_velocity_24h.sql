SELECT transaction_id, customer_id, transaction_dt,
    count(*) OVER (by_time RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS trailing_count,
    count(*) OVER (by_time RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_count
FROM bank_transactions
WINDOW by_time AS (PARTITION BY customer_id ORDER BY epoch_us(transaction_dt))
