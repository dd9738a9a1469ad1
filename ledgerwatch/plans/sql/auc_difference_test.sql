WITH usable AS (SELECT DISTINCT * FROM logged_scores WHERE label IS NOT NULL AND score IS NOT NULL),
sides AS (
    SELECT a.model AS model_a, b.model AS model_b, transaction_id, label,
        unnest([1, -1]) AS side, unnest([a.score, b.score]) AS score
    FROM usable a JOIN usable b USING (transaction_id, label)
    WHERE a.model < b.model
),
placements AS (
    SELECT *,
        if(label = 1,
           (sum(1 - label) OVER upward - sum(1 - label) OVER ties / 2) / nullif(sum(1 - label) OVER whole, 0),
           (sum(label) OVER downward - sum(label) OVER ties / 2) / nullif(sum(label) OVER whole, 0)) AS placement
    FROM sides
    WINDOW whole AS (PARTITION BY model_a, model_b, side), ties AS (PARTITION BY model_a, model_b, side, score),
        upward AS (whole ORDER BY score), downward AS (whole ORDER BY score DESC)
),
gaps AS (
    SELECT model_a, model_b, label, max(placement) FILTER (side = 1) AS a, max(placement) FILTER (side = -1) AS b
    FROM placements
    GROUP BY model_a, model_b, label, transaction_id
)
SELECT model_a, model_b, count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_legit,
    avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (label = 1) / n_fraud + var_samp(a - b) FILTER (label = 0) / n_legit) AS std_error,
    (auc_a - auc_b) / nullif(std_error, 0) AS z_score
FROM gaps
GROUP BY model_a, model_b
