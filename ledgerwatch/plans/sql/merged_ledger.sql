-- uses: delivered = ingest_transaction_csv
SELECT * EXCLUDE (line_id, file_name)
FROM (SELECT * FROM main.bank_transactions UNION ALL BY NAME SELECT * FROM delivered)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC NULLS LAST) = 1
