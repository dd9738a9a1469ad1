-- uses: arrivals = ledger_rows, model_inputs = history_free_inputs, bundle_scores
SELECT transaction_id, customer_id, amount, merchant_type AS merchant, score,
    round_even(score * 1e4, 0) / 1e4 AS fraud_prob, pred AS is_fraud,
    if(pred = 1, '🔴 FRAUD ALERT', '✅ CLEAR') AS alert
FROM arrivals JOIN bundle_scores ON id = transaction_id AND model_name = 'live'
