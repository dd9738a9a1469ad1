-- uses: amount_summary, key_findings
WITH classes AS (
    SELECT segment, (SELECT count(*) FROM bank_transactions t WHERE t.is_fraud = c.is_fraud) AS n_rows, s.*
    FROM (VALUES ('legit', 0), ('fraud', 1)) c(segment, is_fraud)
    LEFT JOIN amount_summary s ON s.is_fraud = c.is_fraud
)
SELECT segment, unnest(['rows', 'count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']) AS metric,
    unnest([n_rows, coalesce(n, 0), mean_amount, std_amount, min_amount, q1, median, q3, max_amount]) AS figure
FROM classes
UNION ALL SELECT 'all', 'rows', count(*) FROM bank_transactions
UNION ALL SELECT 'all', 'columns', 11
UNION ALL SELECT unnest(['all', 'night', 'day', 'foreign']), 'fraud_rate',
    unnest([fraud_rate, night_fraud_rate, day_fraud_rate, foreign_fraud_rate])
FROM key_findings
