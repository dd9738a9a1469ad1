-- uses: arrivals = decode_messages, model_inputs = history_free_inputs, bundle_scores
WITH terms AS (
    SELECT message_id, transaction_id, unnest(features) AS term, unnest(scaled_inputs) AS scaled
    FROM arrivals JOIN bundle_scores ON id = message_id JOIN model_bundles USING (model_name)
    WHERE model_name = 'live' AND pred = 1
)
SELECT message_id, transaction_id,
    (row_number() OVER (PARTITION BY message_id ORDER BY term.weight * scaled DESC, term.name))::INT AS reason_rank,
    term.name AS feature, term.weight * scaled AS log_odds
FROM terms
WHERE log_odds > 0
QUALIFY reason_rank <= 3
