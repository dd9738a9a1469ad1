SELECT *, (row_number() OVER (ORDER BY transaction_id) - 1)::INT AS row_pos
FROM bank_transactions
QUALIFY row_pos < 100
