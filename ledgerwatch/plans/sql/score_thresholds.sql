-- Every distinct score of a model as a threshold, with the rows at it and the rows it flags.
SELECT model, score AS threshold, count(*) FILTER (label = 1) AS fraud_at, count(*) FILTER (label = 0) AS legit_at,
    (sum(fraud_at) OVER falling)::BIGINT AS tp, (sum(legit_at) OVER falling)::BIGINT AS fp,
    (sum(fraud_at) OVER (PARTITION BY model))::BIGINT AS all_fraud,
    (sum(legit_at) OVER (PARTITION BY model))::BIGINT AS all_legit
FROM logged_scores
WHERE label IS NOT NULL AND score IS NOT NULL
GROUP BY model, score
WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
