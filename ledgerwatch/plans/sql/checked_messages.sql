-- Every message with its ten fields as JSON values, of a repeated key the last, and the reason if it is rejected.
-- DuckDB accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
WITH objects AS (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
        ) THEN payload END AS body
    FROM txn_messages
), members AS (
    SELECT *, list_reverse(json_keys(body)) AS names, list_reverse(json_extract(body, '$.*')) AS contents FROM objects
), fields AS (
    SELECT *, [
        contents[list_position(names, name)]
        FOR name IN ['transaction_id', 'customer_id', 'transaction_dt', 'merchant_type', 'country',
            'amount', 'hour_of_day', 'day_of_week', 'is_online', 'is_foreign']
    ] AS f
    FROM members
)
SELECT message_id, received_at, payload, f,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN list_bool_or([json_type(x) NOT IN ('VARCHAR', 'NULL') FOR x IN f[1:5]])
            OR json_type(f[6]) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            OR isinf(try_cast(f[6]::VARCHAR AS DOUBLE))
            OR list_bool_or([
                json_type(x) != 'NULL' AND (json_type(x) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(x AS INT) IS NULL)
                FOR x IN f[7:10]
            ])
        THEN 'wrong_type'
    END AS reason
FROM fields
