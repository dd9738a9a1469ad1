-- uses: feature_table
SELECT transaction_id AS id, COLUMNS(* EXCLUDE (
    transaction_id, customer_id, transaction_dt, country, is_fraud, cust_mean_amount, cust_std_amount, prev_txn_dt
))::DOUBLE AS "\0"
FROM feature_table
