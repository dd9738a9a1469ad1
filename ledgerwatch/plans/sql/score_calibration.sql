SELECT model, least(floor(score * 10), 9)::INT AS bin, count(*) AS n, count(*) FILTER (label = 1) AS n_fraud,
    avg(score) AS mean_score, n_fraud / n AS fraud_share
FROM logged_scores
WHERE label IS NOT NULL AND score IS NOT NULL
GROUP BY 1, 2
