SELECT transaction_id, list_position(vocabulary, merchant_type) - 1 AS merchant_index,
    'merch_' || merchant_type AS feature_name,
    [coalesce(entry = merchant_type, false)::INT FOR entry IN vocabulary] AS one_hot
FROM (
    SELECT *, (
        SELECT coalesce(list(DISTINCT merchant_type ORDER BY merchant_type), [])
        FROM bank_transactions
        WHERE merchant_type IS NOT NULL
    ) AS vocabulary
    FROM bank_transactions
)
