-- uses: feature_matrix
WITH cells AS (
    SELECT transaction_id, if(transaction_dt < TIMESTAMP '2024-10-01', 'train', 'test') AS split, feature, x
    FROM (UNPIVOT feature_matrix ON COLUMNS(* EXCLUDE (transaction_id, label)) INTO NAME feature VALUE x)
    JOIN bank_transactions USING (transaction_id)
), scaler AS (
    SELECT feature, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT transaction_id, split, feature, (x - coalesce(mean, 0)) / coalesce(deviation, 1) AS x
    FROM cells LEFT JOIN scaler USING (feature)
)
SELECT * FROM scaled PIVOT (first(x) FOR feature IN (
    'amount', 'hour_of_day', 'day_of_week', 'is_online', 'is_foreign', 'is_weekend', 'is_night', 'is_business_hour',
    'amount_zscore', 'hours_since_last_txn', 'txn_count_24h', 'merchant_risk_score', 'amount_log', 'is_high_amount',
    'merch_ATM_Withdrawal', 'merch_Clothing', 'merch_Electronics', 'merch_Online_Shopping', 'merch_Petrol_Station',
    'merch_Pharmacy', 'merch_Restaurant', 'merch_Supermarket', 'merch_Travel_Booking', 'merch_Utility_Bill'
))
