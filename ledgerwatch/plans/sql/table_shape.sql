SELECT (SELECT count(*) FROM bank_transactions) AS n_rows, count(*)::INT AS n_columns,
    string_agg(name, ',' ORDER BY cid) AS column_names
FROM pragma_table_info('bank_transactions')
