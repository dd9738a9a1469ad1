-- uses: delivered = ingest_transaction_csv, b = customer_baseline
SELECT line_id, transaction_id, customer_id, amount, cust_mean_amount,
    coalesce(b.cust_std_amount, 1) AS cust_std_amount,
    round_even((amount - cust_mean_amount) / nullif(coalesce(b.cust_std_amount, 1), 0) * 1e4, 0) / 1e4 AS amount_zscore,
    coalesce(amount > 3 * cust_mean_amount + 1e-9, false)::INT AS is_high_amount
FROM delivered LEFT JOIN b USING (customer_id)
