-- uses: bank_transactions = merged_ledger, feature_table
SELECT * FROM feature_table
