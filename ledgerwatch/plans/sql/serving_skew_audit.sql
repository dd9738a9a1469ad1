-- uses: history = score_with_history, serving = scored_ledger
SELECT history.pred AS history_pred, serving.is_fraud AS serving_pred, count(*) AS n_rows,
    count(*) FILTER (t.is_fraud = 1) AS n_fraud, count(*) FILTER (t.is_fraud = 0) AS n_legit,
    avg(abs(history.score - serving.score)) AS mean_abs_gap, max(abs(history.score - serving.score)) AS max_abs_gap
FROM bank_transactions t JOIN history USING (transaction_id) JOIN serving USING (transaction_id)
GROUP BY history_pred, serving_pred
