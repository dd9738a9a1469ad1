-- uses: feature_matrix
-- One all-null row keeps every feature in the result when there are no labelled rows.
WITH ranked AS (
    SELECT feature, label, x,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS midrank
    FROM (SELECT * FROM feature_matrix UNION ALL BY NAME SELECT NULL AS label)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (transaction_id, label))))
)
SELECT feature, avg(x) FILTER (label = 0) AS mean_legit, avg(x) FILTER (label = 1) AS mean_fraud,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM ranked
GROUP BY feature
