-- Every pointer of every clean row, and whether its parent table has that id.
SELECT 'branches' AS table_name, 'address_id' AS column_name, address_id AS id,
       NULL::DECIMAL(18, 2) AS money,
       address_id IN (SELECT address_id FROM raw_addresses) AS is_known
FROM clean_branches
UNION ALL SELECT 'customers', 'address_id', address_id, NULL,
       address_id IN (SELECT address_id FROM raw_addresses) FROM clean_customers
UNION ALL SELECT 'customers', 'customer_type_id', customer_type_id, NULL,
       customer_type_id IN (SELECT customer_type_id FROM customer_types) FROM clean_customers
UNION ALL SELECT 'accounts', 'customer_id', customer_id, balance,
       customer_id IN (SELECT customer_id FROM raw_customers) FROM clean_accounts
UNION ALL SELECT 'accounts', 'account_type_id', account_type_id, balance,
       account_type_id IN (SELECT account_type_id FROM account_types) FROM clean_accounts
UNION ALL SELECT 'accounts', 'account_status_id', account_status_id, balance,
       account_status_id IN (SELECT account_status_id FROM account_statuses) FROM clean_accounts
UNION ALL SELECT 'loans', 'account_id', account_id, principal_amount,
       account_id IN (SELECT account_id FROM raw_accounts) FROM clean_loans
UNION ALL SELECT 'loans', 'loan_status_id', loan_status_id, principal_amount,
       loan_status_id IN (SELECT loan_status_id FROM loan_statuses) FROM clean_loans
UNION ALL SELECT 'transactions', 'account_origin_id', account_origin_id, amount,
       account_origin_id IN (SELECT account_id FROM raw_accounts) FROM clean_transactions
UNION ALL SELECT 'transactions', 'account_destination_id', account_destination_id, amount,
       account_destination_id IN (SELECT account_id FROM raw_accounts) FROM clean_transactions
UNION ALL SELECT 'transactions', 'transaction_type_id', transaction_type_id, amount,
       transaction_type_id IN (SELECT transaction_type_id FROM transaction_types)
FROM clean_transactions
UNION ALL SELECT 'transactions', 'branch_id', branch_id, amount,
       branch_id IN (SELECT branch_id FROM raw_branches) FROM clean_transactions
