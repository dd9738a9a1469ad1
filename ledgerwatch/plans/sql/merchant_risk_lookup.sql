SELECT transaction_id, merchant_type, coalesce(r.merchant_risk_score, 0.3) AS merchant_risk_score,
    (r.merchant_risk_score IS NULL)::INT AS is_default
FROM bank_transactions LEFT JOIN merchant_ratings r USING (merchant_type)
