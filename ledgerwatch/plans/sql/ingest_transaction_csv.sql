-- uses: checked_lines
SELECT line_id, file_name, f[1] AS transaction_id, f[2] AS customer_id,
    try_cast(f[3] AS TIMESTAMP) AS transaction_dt, try_cast(f[4] AS DOUBLE) AS amount,
    f[5] AS merchant_type, f[6] AS country,
    try_cast(f[7] AS INT) AS hour_of_day, try_cast(f[8] AS INT) AS day_of_week,
    try_cast(f[9] AS INT) AS is_online, try_cast(f[10] AS INT) AS is_foreign, try_cast(f[11] AS INT) AS is_fraud
FROM checked_lines
WHERE reason IS NULL
