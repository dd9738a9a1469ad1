WITH RECURSIVE kept AS (
    SELECT customer_id, amount, 0 AS pass FROM bank_transactions WHERE amount IS NOT NULL
    UNION ALL
    SELECT customer_id, amount, pass + 1
    FROM (
        SELECT *, abs(amount - avg(amount) OVER customer) > 3 * stddev_samp(amount) OVER customer + 1e-9 AS far
        FROM kept
        WINDOW customer AS (PARTITION BY customer_id)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY customer_id) AND NOT far
)
SELECT customer_id, count(*) AS n_kept, max(n_kept) OVER (PARTITION BY customer_id) - n_kept AS n_dropped,
    pass AS n_rounds, avg(amount) AS cust_mean_amount, stddev_samp(amount) AS cust_std_amount
FROM kept
GROUP BY customer_id, pass
QUALIFY pass = max(pass) OVER (PARTITION BY customer_id)
