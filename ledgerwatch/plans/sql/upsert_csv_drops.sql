-- uses: merged_ledger
SELECT *,
    CASE
        WHEN transaction_id NOT IN (SELECT transaction_id FROM bank_transactions) THEN 'inserted'
        WHEN transaction_id IN (
            SELECT transaction_id FROM (SELECT * FROM merged_ledger EXCEPT SELECT * FROM bank_transactions)
        ) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged_ledger
