-- uses: arrivals = decode_messages, i = history_free_inputs, b = customer_baseline
SELECT i.* REPLACE (
    (i.amount - coalesce(cust_mean_amount, 500)) / coalesce(cust_std_amount, 400) AS amount_zscore,
    (i.amount > coalesce(3 * cust_mean_amount + 1e-9, 1500))::DOUBLE AS is_high_amount
)
FROM arrivals JOIN i ON id = message_id LEFT JOIN b ON b.customer_id = arrivals.customer_id AND cust_std_amount > 0
