WITH gaps AS (
    SELECT *, epoch(transaction_dt - lag(transaction_dt) OVER (PARTITION BY customer_id ORDER BY transaction_dt)) AS gap
    FROM bank_transactions
), runs AS (
    SELECT *, sum(if(gap > 600, 1, 0)) OVER (PARTITION BY customer_id ORDER BY transaction_dt) AS run FROM gaps
)
SELECT customer_id, min(transaction_dt) AS burst_start, max(transaction_dt) AS burst_end, count(*) AS n_txns,
    count(*) FILTER (is_fraud = 1) AS n_fraud, coalesce(sum(amount), 0) AS amount_total
FROM runs
GROUP BY customer_id, run
HAVING count(*) >= 3
