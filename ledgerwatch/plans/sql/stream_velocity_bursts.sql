-- uses: decode_messages
WITH gaps AS (
    SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)) AS gap
    FROM decode_messages
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY customer_id ORDER BY event_time) AS run FROM gaps
)
SELECT customer_id, min(event_time) AS burst_start, max(event_time) AS burst_end,
    count(DISTINCT transaction_id) AS n_txns
FROM runs
GROUP BY customer_id, run
HAVING n_txns >= 3
