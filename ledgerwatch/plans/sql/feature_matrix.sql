-- uses: feature_table
SELECT transaction_id, is_fraud AS label,
    coalesce(COLUMNS(* EXCLUDE (
        transaction_id, customer_id, transaction_dt, country, is_fraud, cust_mean_amount, cust_std_amount, prev_txn_dt
    ))::DOUBLE, 0) AS "\0"
FROM feature_table
WHERE is_fraud IN (0, 1)
