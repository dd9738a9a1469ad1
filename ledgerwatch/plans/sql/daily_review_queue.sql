-- uses: scored_messages
SELECT received_at::DATE AS review_date, customer_id,
    row_number() OVER (
        PARTITION BY review_date ORDER BY max(fraud_prob) DESC, count(*) DESC, customer_id
    )::INT AS queue_pos,
    count(*) AS n_alerts, max(fraud_prob) AS max_prob, coalesce(sum(amount), 0) AS alert_amount
FROM scored_messages
WHERE is_fraud = 1 AND customer_id IS NOT NULL
GROUP BY review_date, customer_id
QUALIFY queue_pos <= 5
