-- uses: decode_messages
SELECT message_id, customer_id, received_at,
    round_even(
        coalesce((epoch_us(received_at) - lag(epoch_us(received_at)) OVER arrival) / 1e6 / 3600, 24) * 100, 0
    ) / 100 AS hours_since_last_txn,
    row_number() OVER arrival - count(*) OVER (
        PARTITION BY customer_id ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 24 HOURS PRECEDING
    ) AS txn_count_24h
FROM decode_messages
WHERE customer_id IS NOT NULL
WINDOW arrival AS (PARTITION BY customer_id ORDER BY received_at, message_id)
