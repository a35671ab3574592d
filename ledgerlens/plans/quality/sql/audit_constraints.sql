WITH own_ids AS (
    SELECT 'dim_customer_type' AS table_name, 'customer_type_id' AS column_name,
           customer_type_id AS id
    FROM customer_types
    UNION ALL SELECT 'dim_account_type', 'account_type_id', account_type_id FROM account_types
    UNION ALL SELECT 'dim_account_status', 'account_status_id', account_status_id
    FROM account_statuses
    UNION ALL SELECT 'dim_loan_status', 'loan_status_id', loan_status_id FROM loan_statuses
    UNION ALL SELECT 'dim_transaction_type', 'transaction_type_id', transaction_type_id
    FROM transaction_types
    UNION ALL SELECT 'dim_address', 'address_id', address_id FROM clean_addresses
    UNION ALL SELECT 'dim_branch', 'branch_id', branch_id FROM clean_branches
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM clean_customers
    UNION ALL SELECT 'fact_account', 'account_id', account_id FROM clean_accounts
    UNION ALL SELECT 'fact_loan', 'loan_id', loan_id FROM clean_loans
    UNION ALL SELECT 'fact_transaction', 'transaction_id', transaction_id FROM clean_transactions
), texts AS (
    SELECT 'dim_customer_type' AS table_name, 'type_name' AS column_name, type_name AS content,
           50 AS allowed
    FROM customer_types
    UNION ALL SELECT 'dim_account_type', 'type_name', type_name, 50 FROM account_types
    UNION ALL SELECT 'dim_account_status', 'status_name', status_name, 50 FROM account_statuses
    UNION ALL SELECT 'dim_loan_status', 'status_name', status_name, 50 FROM loan_statuses
    UNION ALL SELECT 'dim_transaction_type', 'type_name', type_name, 50 FROM transaction_types
    UNION ALL SELECT 'dim_address', 'street', street, 150 FROM clean_addresses
    UNION ALL SELECT 'dim_address', 'city', city, 100 FROM clean_addresses
    UNION ALL SELECT 'dim_address', 'country', country, 100 FROM clean_addresses
    UNION ALL SELECT 'dim_branch', 'branch_name', branch_name, 100 FROM clean_branches
    UNION ALL SELECT 'dim_customer', 'first_name', first_name, 100 FROM clean_customers
    UNION ALL SELECT 'dim_customer', 'last_name', last_name, 100 FROM clean_customers
    UNION ALL SELECT 'fact_transaction', 'description', description, 200 FROM clean_transactions
), star_names(table_name, star_name) AS (
    VALUES ('branches', 'dim_branch'), ('customers', 'dim_customer'), ('accounts', 'fact_account'),
           ('loans', 'fact_loan'), ('transactions', 'fact_transaction')
)
SELECT table_name, 'primary_key' AS constraint_kind, column_name,
       count(*) - count(DISTINCT id) AS violations
FROM own_ids GROUP BY ALL
UNION ALL
SELECT table_name, 'not_null', column_name, count(*) - count(content)
FROM texts WHERE column_name IN ('type_name', 'status_name', 'branch_name') GROUP BY ALL
UNION ALL
SELECT table_name, 'max_length', column_name, count(*) FILTER (length(content) > allowed)
FROM texts GROUP BY ALL
UNION ALL
SELECT star_name, 'foreign_key', column_name, count(id) FILTER (NOT is_known)
FROM foreign_key_values JOIN star_names USING (table_name) GROUP BY ALL
