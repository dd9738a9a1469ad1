-- uses: fenced_amounts
SELECT is_fraud, count(*) AS n, q1, median, q3,
    least(q1, min(amount) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(amount) FILTER (side IS NULL)) AS whisker_high,
    count(*) FILTER (side = 'low') AS n_low, count(*) FILTER (side = 'high') AS n_high
FROM fenced_amounts
GROUP BY is_fraud, q1, median, q3
