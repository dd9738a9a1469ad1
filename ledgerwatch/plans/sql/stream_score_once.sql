-- uses: scored_messages
SELECT message_id, transaction_id, customer_id, amount, fraud_prob, is_fraud
FROM scored_messages
QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
