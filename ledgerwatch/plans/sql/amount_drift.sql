-- uses: decode_messages
WITH booked AS (
    SELECT list(amount ORDER BY amount) AS sorted FROM bank_transactions WHERE amount IS NOT NULL
), amounts AS (
    SELECT amount, on_topic, (SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] FROM booked) AS edges
    FROM (SELECT amount, false AS on_topic FROM bank_transactions UNION ALL SELECT amount, true FROM decode_messages)
    WHERE amount IS NOT NULL
), shares AS (
    SELECT bin, count(*) FILTER (NOT on_topic) AS n_ledger, count(*) FILTER (on_topic) AS n_topic,
        nullif(n_ledger, 0) / sum(n_ledger) OVER () AS a, nullif(n_topic, 0) / sum(n_topic) OVER () AS b
    FROM range(10) bins(bin)
    LEFT JOIN (SELECT on_topic, len([e FOR e IN edges IF e < amount]) AS bin FROM amounts) USING (bin)
    GROUP BY bin
)
SELECT bin::INT AS bin, n_ledger, n_topic, (b - a) * ln(b / a) AS drift_term FROM shares
