WITH history AS (
    SELECT *,
        count(amount) OVER earlier AS n_prior,
        coalesce(min(amount) OVER earlier < max(amount) OVER earlier, false) AS varies,
        sum(amount::DECIMAL(18, 2)) OVER earlier AS total,
        stddev_samp(amount) OVER earlier AS deviation,
        lag(transaction_dt) OVER (PARTITION BY customer_id ORDER BY transaction_dt, transaction_id) AS previous,
        count(*) OVER last_day AS txn_count_24h
    FROM bank_transactions
    WINDOW
        earlier AS (
            PARTITION BY customer_id ORDER BY epoch_us(transaction_dt) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        last_day AS (PARTITION BY customer_id ORDER BY epoch_us(transaction_dt) RANGE 86399999999 PRECEDING)
)
SELECT transaction_id, customer_id, transaction_dt, n_prior,
    if(varies, total::DOUBLE / n_prior, 500) AS cust_mean_amount, if(varies, deviation, 400) AS cust_std_amount,
    round_even((amount - cust_mean_amount) / cust_std_amount * 1e4, 0) / 1e4 AS amount_zscore,
    coalesce(if(varies, amount::DECIMAL(18, 2) * n_prior > 3 * total, amount > 1500), false)::INT AS is_high_amount,
    round_even(coalesce(epoch(transaction_dt - previous) / 3600, 24) * 100, 0) / 100 AS hours_since_last_txn,
    txn_count_24h
FROM history
