SELECT * EXCLUDE (merchant_type),
    coalesce(day_of_week >= 5, false)::INT AS is_weekend,
    coalesce(hour_of_day BETWEEN 0 AND 4, false)::INT AS is_night,
    coalesce(hour_of_day BETWEEN 9 AND 17, false)::INT AS is_business_hour,
    avg(amount::DECIMAL(18, 2)) OVER customer AS cust_mean_amount,
    CASE
        WHEN count(amount) OVER customer < 2 THEN 1
        WHEN min(amount) OVER customer = max(amount) OVER customer THEN 0
        ELSE stddev_samp(amount) OVER customer
    END AS cust_std_amount,
    round_even((amount - cust_mean_amount) / nullif(cust_std_amount, 0) * 1e4, 0) / 1e4 AS amount_zscore,
    lag(transaction_dt) OVER (customer ORDER BY transaction_dt, transaction_id) AS prev_txn_dt,
    round_even(coalesce(epoch(transaction_dt - prev_txn_dt) / 3600, 24) * 100, 0) / 100 AS hours_since_last_txn,
    count(*) OVER (
        customer ORDER BY epoch_us(transaction_dt) RANGE BETWEEN 86399999999 PRECEDING AND UNBOUNDED FOLLOWING
    ) AS txn_count_24h,
    CASE merchant_type
        WHEN 'Online_Shopping' THEN 0.8 WHEN 'ATM_Withdrawal' THEN 0.75 WHEN 'Electronics' THEN 0.7
        WHEN 'Travel_Booking' THEN 0.65 WHEN 'Clothing' THEN 0.2 WHEN 'Restaurant' THEN 0.1
        WHEN 'Petrol_Station' THEN 0.1 WHEN 'Supermarket' THEN 0.05 WHEN 'Pharmacy' THEN 0.05
        WHEN 'Utility_Bill' THEN 0.05 ELSE 0.3
    END::DOUBLE AS merchant_risk_score,
    CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
    coalesce(
        amount::DECIMAL(18, 2) * count(amount) OVER customer > 3 * sum(amount::DECIMAL(18, 2)) OVER customer, false
    )::INT AS is_high_amount,
    coalesce(merchant_type = 'ATM_Withdrawal', false)::INT AS merch_ATM_Withdrawal,
    coalesce(merchant_type = 'Clothing', false)::INT AS merch_Clothing,
    coalesce(merchant_type = 'Electronics', false)::INT AS merch_Electronics,
    coalesce(merchant_type = 'Online_Shopping', false)::INT AS merch_Online_Shopping,
    coalesce(merchant_type = 'Petrol_Station', false)::INT AS merch_Petrol_Station,
    coalesce(merchant_type = 'Pharmacy', false)::INT AS merch_Pharmacy,
    coalesce(merchant_type = 'Restaurant', false)::INT AS merch_Restaurant,
    coalesce(merchant_type = 'Supermarket', false)::INT AS merch_Supermarket,
    coalesce(merchant_type = 'Travel_Booking', false)::INT AS merch_Travel_Booking,
    coalesce(merchant_type = 'Utility_Bill', false)::INT AS merch_Utility_Bill
FROM bank_transactions
WINDOW customer AS (PARTITION BY customer_id)
