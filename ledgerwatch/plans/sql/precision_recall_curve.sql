-- uses: score_thresholds
SELECT model, threshold, fp, tp, tp / (tp + fp) AS "precision", tp / nullif(all_fraud, 0) AS recall
FROM score_thresholds
UNION ALL
SELECT DISTINCT model, NULL, 0, 0, 1, 0 FROM score_thresholds
