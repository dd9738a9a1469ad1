-- uses: f = feature_table, velocity = trailing_velocity_24h
SELECT transaction_id, row_number() OVER (ORDER BY amount_zscore DESC, transaction_id)::INT AS unusual_rank,
    f.customer_id, amount, amount_zscore, hours_since_last_txn, trailing_count, merchant_risk_score
FROM f JOIN velocity USING (transaction_id)
WHERE amount_zscore IS NOT NULL
QUALIFY unusual_rank <= 20
