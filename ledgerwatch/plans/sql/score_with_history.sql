-- uses: model_inputs = history_inputs, bundle_scores
SELECT transaction_id, customer_id, amount, score, pred
FROM bank_transactions JOIN bundle_scores ON id = transaction_id AND model_name = 'live'
