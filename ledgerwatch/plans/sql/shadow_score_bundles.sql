-- uses: arrivals = decode_messages, model_inputs = history_free_inputs, bundle_scores
SELECT model_name, count(id) AS processed, count(*) FILTER (pred = 1) AS flagged,
    count(*) FILTER (pred > live_pred) AS gained, count(*) FILTER (pred < live_pred) AS lost, avg(score) AS mean_prob
FROM model_bundles
LEFT JOIN (
    SELECT id, model_name, score, pred, max(pred) FILTER (model_name = 'live') OVER (PARTITION BY id) AS live_pred
    FROM bundle_scores
) USING (model_name)
GROUP BY model_name
