-- uses: loaded = ingest_transaction_csv, rejected = csv_quarantine
SELECT l.file_name, count(*) AS n_lines,
    count(*) - count(loaded.line_id) - count(rejected.line_id) AS n_skipped,
    count(loaded.line_id) AS n_valid, count(rejected.line_id) AS n_rejected,
    min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt, coalesce(sum(amount), 0) AS amount_total
FROM txn_csv_lines l
LEFT JOIN loaded ON loaded.line_id = l.line_id
LEFT JOIN rejected ON rejected.line_id = l.line_id
GROUP BY l.file_name
