WITH decided AS (
    SELECT model, label, (score >= 0.4)::INT AS pred FROM logged_scores WHERE label IS NOT NULL AND score IS NOT NULL
), classes AS (
    SELECT model, class::VARCHAR AS item,
        coalesce(avg((label = class)::INT) FILTER (pred = class), 0) AS "precision",
        coalesce(avg((pred = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest(list_distinct([label, pred])) AS class FROM decided)
    GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, avg((label = pred)::INT), count(*) FROM decided GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY model
