SELECT model,
    count(*) FILTER (label = 0 AND score < 0.4) AS tn, count(*) FILTER (label = 0 AND score >= 0.4) AS fp,
    count(*) FILTER (label = 1 AND score < 0.4) AS fn, count(*) FILTER (label = 1 AND score >= 0.4) AS tp,
    count(*) FILTER (label IS NULL OR score IS NULL) AS n_skipped
FROM logged_scores
GROUP BY model
