SELECT hour_of_day, count(*) AS n_labelled, sum(is_fraud)::BIGINT AS n_fraud, 100 * n_fraud / n_labelled AS fraud_rate,
    (hour_of_day BETWEEN 0 AND 4)::INT AS is_night
FROM bank_transactions
WHERE is_fraud IN (0, 1) AND hour_of_day IS NOT NULL
GROUP BY hour_of_day
