-- uses: m = decode_messages
SELECT transaction_id, count(message_id) AS n_messages, min(received_at) AS first_received,
    CASE
        WHEN n_messages = 0 THEN 'lost' WHEN count(t.transaction_dt) = 0 THEN 'unbooked'
        WHEN n_messages > 1 THEN 'repeated' ELSE 'delivered'
    END AS status,
    coalesce(bool_or(t.amount != m.amount), false)::INT AS amount_differs
FROM bank_transactions t FULL JOIN m USING (transaction_id)
WHERE transaction_id IS NOT NULL AND (message_id IS NOT NULL OR t.transaction_dt >= TIMESTAMP '2024-11-01')
GROUP BY transaction_id
