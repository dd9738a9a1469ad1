-- The ledger as the scorer sees it: without the label.
SELECT * EXCLUDE (is_fraud) FROM bank_transactions
