-- The 24 model inputs of each row of a table called "arrivals", from the row's own fields.
SELECT id, amount, hour_of_day, day_of_week, is_online, is_foreign,
    (day_of_week >= 5)::DOUBLE AS is_weekend, (hour_of_day <= 4)::DOUBLE AS is_night,
    (hour_of_day BETWEEN 9 AND 17)::DOUBLE AS is_business_hour, (amount - 500) / 400 AS amount_zscore,
    6::DOUBLE AS hours_since_last_txn, 1::DOUBLE AS txn_count_24h,
    CASE merchant_type
        WHEN 'Online_Shopping' THEN 0.8 WHEN 'ATM_Withdrawal' THEN 0.75 WHEN 'Electronics' THEN 0.7
        WHEN 'Travel_Booking' THEN 0.65 WHEN 'Clothing' THEN 0.2 WHEN 'Restaurant' THEN 0.1
        WHEN 'Petrol_Station' THEN 0.1 WHEN 'Supermarket' THEN 0.05 WHEN 'Pharmacy' THEN 0.05
        WHEN 'Utility_Bill' THEN 0.05 ELSE 0.3
    END::DOUBLE AS merchant_risk_score,
    CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log, (amount > 1500)::DOUBLE AS is_high_amount,
    coalesce(merchant_type = 'ATM_Withdrawal', false)::DOUBLE AS merch_ATM_Withdrawal,
    coalesce(merchant_type = 'Clothing', false)::DOUBLE AS merch_Clothing,
    coalesce(merchant_type = 'Electronics', false)::DOUBLE AS merch_Electronics,
    coalesce(merchant_type = 'Online_Shopping', false)::DOUBLE AS merch_Online_Shopping,
    coalesce(merchant_type = 'Petrol_Station', false)::DOUBLE AS merch_Petrol_Station,
    coalesce(merchant_type = 'Pharmacy', false)::DOUBLE AS merch_Pharmacy,
    coalesce(merchant_type = 'Restaurant', false)::DOUBLE AS merch_Restaurant,
    coalesce(merchant_type = 'Supermarket', false)::DOUBLE AS merch_Supermarket,
    coalesce(merchant_type = 'Travel_Booking', false)::DOUBLE AS merch_Travel_Booking,
    coalesce(merchant_type = 'Utility_Bill', false)::DOUBLE AS merch_Utility_Bill
FROM (
    SELECT #1 AS id, merchant_type, coalesce(amount, 0) AS amount, coalesce(hour_of_day, 12)::DOUBLE AS hour_of_day,
        coalesce(day_of_week, 1)::DOUBLE AS day_of_week, coalesce(is_online, 0)::DOUBLE AS is_online,
        coalesce(is_foreign, 0)::DOUBLE AS is_foreign
    FROM arrivals
)
