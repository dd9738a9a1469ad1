-- Every delivered line that is not skipped, with its fields as text and the reason if it is rejected.
WITH split AS (
    SELECT *,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*)){10}') AS well_formed,
        [
            nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM txn_csv_lines
    WHERE line_text NOT IN ('', 'transaction_id,customer_id,transaction_dt,amount,merchant_type,country,'
        || 'hour_of_day,day_of_week,is_online,is_foreign,is_fraud')
)
SELECT line_id, file_name, line_text, f,
    CASE
        WHEN NOT well_formed THEN 'layout'
        WHEN f[1] IS NULL THEN 'transaction_id'
        WHEN f[2] IS NULL THEN 'customer_id'
        WHEN (length(f[3]) = 19 AND try_cast(f[3] AS TIMESTAMP)::VARCHAR = f[3]) IS NOT TRUE THEN 'transaction_dt'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,12}(\.[0-9]{1,2})?') THEN 'amount'
        WHEN NOT regexp_full_match(f[7], '-?[0-9]{1,9}') THEN 'hour_of_day'
        WHEN NOT regexp_full_match(f[8], '-?[0-9]{1,9}') THEN 'day_of_week'
        WHEN f[9] NOT IN ('0', '1') THEN 'is_online'
        WHEN f[10] NOT IN ('0', '1') THEN 'is_foreign'
        WHEN f[11] NOT IN ('0', '1') THEN 'is_fraud'
    END AS reason
FROM split
