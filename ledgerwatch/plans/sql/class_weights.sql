WITH sizes AS (
    SELECT count(is_fraud) AS n, sum(is_fraud) AS n_fraud, (n + 4) // 5 AS n_test,
        (2 * n_test * n_fraud + n) // nullif(2 * n, 0) AS test_fraud
    FROM bank_transactions
), training AS (
    SELECT unnest([0, 1]) AS label,
        unnest([n - n_fraud - (n_test - test_fraud), n_fraud - test_fraud])::BIGINT AS n_train
    FROM sizes
)
SELECT label, n_train, sum(n_train) OVER () / (count(*) OVER () * n_train) AS weight FROM training WHERE n_train > 0
