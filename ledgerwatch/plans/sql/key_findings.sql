SELECT avg(amount) FILTER (is_fraud = 1) AS mean_fraud_amount, avg(amount) FILTER (is_fraud = 0) AS mean_legit_amount,
    100 * avg(is_fraud) AS fraud_rate,
    100 * avg(is_fraud) FILTER (hour_of_day <= 4) AS night_fraud_rate,
    100 * avg(is_fraud) FILTER (hour_of_day > 4) AS day_fraud_rate,
    100 * avg(is_fraud) FILTER (is_foreign = 1) AS foreign_fraud_rate
FROM bank_transactions
