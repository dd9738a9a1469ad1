-- uses: arrivals = decode_messages, model_inputs = history_free_inputs, bundle_scores
SELECT arrivals.*, merchant_type AS merchant, round_even(score * 1e4, 0) / 1e4 AS fraud_prob, pred AS is_fraud,
    if(pred = 1, '🔴 FRAUD ALERT', '✅ CLEAR') AS alert
FROM arrivals JOIN bundle_scores ON id = message_id AND model_name = 'live'
