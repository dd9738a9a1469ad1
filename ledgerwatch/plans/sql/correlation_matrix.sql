WITH names AS (
    SELECT unnest(['amount', 'hour_of_day', 'day_of_week', 'is_online', 'is_foreign', 'is_fraud']) AS name
), cells AS (
    SELECT transaction_id, name, x
    FROM bank_transactions
    UNPIVOT (x FOR name IN (amount, hour_of_day, day_of_week, is_online, is_foreign, is_fraud))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (transaction_id)
    GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(n, 0) AS n, r
FROM (SELECT name AS column_a, unnest(list(name) OVER ()) AS column_b FROM names)
LEFT JOIN pairs USING (column_a, column_b)
