SELECT transaction_id, hour_of_day, hour(transaction_dt)::INT AS derived_hour,
    day_of_week, (isodow(transaction_dt) - 1)::INT AS derived_day,
    is_online, coalesce(merchant_type IN ('Online_Shopping', 'Travel_Booking'), false)::INT AS derived_online,
    (hour_of_day IS DISTINCT FROM derived_hour)::INT + (day_of_week IS DISTINCT FROM derived_day)::INT
        + (is_online IS DISTINCT FROM derived_online)::INT AS n_differences
FROM bank_transactions
WHERE n_differences > 0
