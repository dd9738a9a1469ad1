-- uses: score_thresholds
SELECT model, goal, threshold, tp, fp, all_fraud - tp AS fn,
    tp / (tp + fp) AS "precision", tp / all_fraud AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
FROM (SELECT *, unnest(['recall_90', 'best_f1']) AS goal FROM score_thresholds)
WHERE all_fraud > 0 AND (goal = 'best_f1' OR 10 * tp >= 9 * all_fraud)
QUALIFY row_number() OVER (PARTITION BY model, goal ORDER BY if(goal = 'best_f1', f1, 0) DESC, threshold DESC) = 1
