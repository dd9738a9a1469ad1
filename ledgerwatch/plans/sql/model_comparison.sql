WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model ORDER BY score)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS midrank,
        avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM logged_scores
    WHERE label IS NOT NULL AND score IS NOT NULL
)
SELECT model, count(*) AS n, sum(label)::BIGINT AS n_fraud,
    (sum(midrank * label) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * (n - n_fraud), 0) AS auc,
    avg(precision_here) FILTER (label = 1) AS avg_precision,
    coalesce(
        2 * count(*) FILTER (label = 1 AND score >= 0.4) / nullif(n_fraud + count(*) FILTER (score >= 0.4), 0), 0
    ) AS f1_fraud,
    (auc IS NOT NULL AND 1 = row_number() OVER (
        ORDER BY auc DESC NULLS LAST,
            list_position(['Logistic Regression', 'Random Forest', 'Gradient Boosting'], model) NULLS LAST, model
    ))::INT AS is_best
FROM ranked
GROUP BY model
