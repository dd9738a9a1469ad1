-- uses: score_thresholds
WITH points AS (
    SELECT model, threshold, fp, tp, all_legit, all_fraud
    FROM score_thresholds
    WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
        OR lead([fraud_at, legit_at]) OVER falling IS DISTINCT FROM [fraud_at, legit_at]
    UNION ALL
    SELECT DISTINCT model, NULL, 0, 0, all_legit, all_fraud FROM score_thresholds
)
SELECT model, threshold, fp, tp, fp / nullif(all_legit, 0) AS fpr, tp / nullif(all_fraud, 0) AS tpr FROM points
