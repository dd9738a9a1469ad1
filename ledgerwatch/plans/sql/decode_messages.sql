-- uses: checked_messages
SELECT message_id, received_at, f[1] ->> '$' AS transaction_id, f[2] ->> '$' AS customer_id,
    f[3] ->> '$' AS transaction_dt, try_cast(f[6] AS DOUBLE) AS amount,
    f[4] ->> '$' AS merchant_type, f[5] ->> '$' AS country,
    try_cast(f[7] AS INT) AS hour_of_day, try_cast(f[8] AS INT) AS day_of_week,
    try_cast(f[9] AS INT) AS is_online, try_cast(f[10] AS INT) AS is_foreign,
    CASE WHEN length(transaction_dt) = 19 AND try_cast(transaction_dt AS TIMESTAMP)::VARCHAR = transaction_dt
        THEN try_cast(transaction_dt AS TIMESTAMP)
    END AS event_time
FROM checked_messages
WHERE reason IS NULL
