SELECT table_name, 'null_' || column_name AS issue, count(*) FILTER (is_missing) AS issue_count
FROM raw_cells
WHERE column_name IN ('street', 'city', 'country', 'first_name', 'last_name', 'date_of_birth',
                      'opening_date', 'start_date', 'estimated_end_date', 'transaction_date')
GROUP BY ALL
UNION ALL
SELECT table_name, 'future_' || column_name,
       count(*) FILTER (parsed_value > TIMESTAMP '2024-07-01')
FROM parse_mixed_dates WHERE table_name <> 'loans' GROUP BY ALL
UNION ALL
SELECT table_name, 'negative_' || column_name, count(*) FILTER (parsed_value < 0)
FROM parse_number_text WHERE table_name <> 'loans' GROUP BY ALL
UNION ALL SELECT 'addresses', 'duplicate_rows', count(*) - (SELECT count(*) FROM clean_addresses)
FROM raw_addresses
UNION ALL SELECT 'branches', 'duplicate_rows', count(*) - (SELECT count(*) FROM clean_branches)
FROM raw_branches
UNION ALL SELECT 'customers', 'duplicate_keys', count(*) - count(DISTINCT customer_id)
FROM raw_customers
UNION ALL SELECT 'accounts', 'duplicate_keys', count(*) - count(DISTINCT account_id)
FROM raw_accounts
UNION ALL SELECT 'loans', 'duplicate_keys', count(*) - count(DISTINCT loan_id)
FROM raw_loans
UNION ALL SELECT 'transactions', 'duplicate_keys', count(*) - count(DISTINCT transaction_id)
FROM raw_transactions
UNION ALL SELECT 'accounts', 'orphan_customer_id', count(*) FILTER (is_orphan_customer)
FROM clean_accounts
UNION ALL SELECT 'loans', 'orphan_account_id', count(*) FILTER (is_orphan_account)
FROM clean_loans
UNION ALL SELECT 'transactions', 'orphan_account_origin_id', count(*) FILTER (origin_orphan)
FROM clean_transactions
UNION ALL SELECT 'transactions', 'orphan_account_destination_id',
                 count(*) FILTER (destination_orphan)
FROM clean_transactions
UNION ALL SELECT 'transactions', 'self_transfer', count(*) FILTER (is_self_transfer)
FROM clean_transactions
