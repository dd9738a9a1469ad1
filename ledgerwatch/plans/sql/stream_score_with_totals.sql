-- uses: scored_messages
SELECT message_id, transaction_id, fraud_prob, is_fraud, row_number() OVER arrival AS processed,
    (sum(is_fraud) OVER arrival)::BIGINT AS flagged, if(processed % 20 = 0, 100 * flagged / processed, NULL) AS flagged_pct
FROM scored_messages
WINDOW arrival AS (ORDER BY received_at, message_id)
