-- uses: arrivals = decode_messages, history_free_inputs
SELECT * RENAME (id AS message_id) FROM history_free_inputs
