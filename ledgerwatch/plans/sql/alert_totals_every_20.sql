-- uses: scored_messages
SELECT row_number() OVER arrival AS processed, message_id, (sum(is_fraud) OVER arrival)::BIGINT AS flagged,
    100 * flagged / processed AS flagged_pct
FROM scored_messages
WINDOW arrival AS (ORDER BY received_at, message_id)
QUALIFY processed % 20 = 0
