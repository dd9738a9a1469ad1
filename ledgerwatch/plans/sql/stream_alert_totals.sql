-- uses: scored_messages
SELECT count(*) AS processed, count(*) FILTER (is_fraud = 1) AS flagged,
    (SELECT count(*) FROM txn_messages) - count(*) AS rejected, 100 * flagged / nullif(processed, 0) AS flagged_pct
FROM scored_messages
