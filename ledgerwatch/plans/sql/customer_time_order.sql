SELECT transaction_id, customer_id, transaction_dt, amount,
    row_number() OVER (ORDER BY customer_id, transaction_dt, transaction_id) - 1 AS row_pos,
    row_number() OVER (PARTITION BY customer_id ORDER BY transaction_dt, transaction_id) - 1 AS customer_pos
FROM bank_transactions
