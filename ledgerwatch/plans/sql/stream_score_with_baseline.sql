-- uses: m = decode_messages, model_inputs = baseline_inputs, bundle_scores
SELECT message_id, customer_id,
    (SELECT count(DISTINCT amount) > 1 FROM bank_transactions t WHERE t.customer_id = m.customer_id)::INT
        AS has_baseline,
    amount_zscore, is_high_amount::INT AS is_high_amount, round_even(score * 1e4, 0) / 1e4 AS fraud_prob,
    pred AS is_fraud
FROM model_inputs JOIN bundle_scores USING (id) JOIN m ON id = message_id
WHERE model_name = 'live'
