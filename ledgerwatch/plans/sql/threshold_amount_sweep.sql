WITH decided AS (
    SELECT model, label, amount::DECIMAL(18, 2) AS amount, threshold_pct, score >= threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM logged_scores)
    LEFT JOIN bank_transactions USING (transaction_id)
    WHERE label IS NOT NULL AND score IS NOT NULL
)
SELECT model, threshold_pct,
    count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
    coalesce(sum(amount) FILTER (flagged AND label = 1), 0)::DOUBLE AS caught_amount,
    coalesce(sum(amount) FILTER (NOT flagged AND label = 1), 0)::DOUBLE AS missed_amount,
    coalesce(sum(amount) FILTER (flagged AND label = 0), 0)::DOUBLE AS held_amount
FROM decided
GROUP BY model, threshold_pct
