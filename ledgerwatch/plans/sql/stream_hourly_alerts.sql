-- uses: scored_messages
SELECT date_trunc('hour', coalesce(event_time, received_at)) AS hour_start, count(*) AS processed,
    count(*) FILTER (is_fraud = 1) AS flagged, 100 * flagged / processed AS flagged_pct,
    coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS flagged_amount
FROM scored_messages
GROUP BY hour_start
