-- uses: arrivals = decode_messages, model_inputs = history_free_inputs, bundle_scores
SELECT id AS message_id, model_name, inputs, scaled_inputs FROM bundle_scores
