-- uses: scored_ledger
SELECT count(*) AS processed, count(*) FILTER (is_fraud = 1) AS flagged,
    100 * flagged / nullif(processed, 0) AS flagged_pct
FROM scored_ledger
