WITH ranges AS (
    SELECT is_fraud, count(*) AS n_total, CASE WHEN min(amount) = max(amount) THEN 0.5 ELSE 0 END AS margin,
        min(amount) - margin AS lowest, max(amount) + margin AS highest, (highest - lowest) / 50 AS width
    FROM bank_transactions
    WHERE is_fraud IN (0, 1) AND amount IS NOT NULL
    GROUP BY is_fraud
), bins AS (
    SELECT *, lowest + bin * width AS lo, CASE WHEN bin = 49 THEN highest ELSE lowest + (bin + 1) * width END AS hi
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
)
SELECT b.is_fraud, bin, lo, hi, count(amount) AS n, count(amount) / (n_total * width) AS density
FROM bins b
LEFT JOIN bank_transactions t ON t.is_fraud = b.is_fraud AND amount BETWEEN lo AND hi AND (amount < hi OR bin = 49)
GROUP BY b.is_fraud, bin, lo, hi, n_total, width
