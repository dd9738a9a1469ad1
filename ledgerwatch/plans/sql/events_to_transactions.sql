SELECT printf('TXN%06d', event_id) AS transaction_id, printf('CUST%04d', user_id) AS customer_id,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS transaction_dt,
    CASE WHEN isfinite(value) THEN least(round_even(value * 100, 0) / 100, 3000) END AS amount,
    event_type AS merchant_type, hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week
FROM events
