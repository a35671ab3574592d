-- Every delivered value as text, with the own id of its row.
WITH cells AS (
    SELECT 'transactions' AS table_name, * FROM (
        SELECT source_seq, transaction_id AS record_id, COLUMNS(* EXCLUDE source_seq)::TEXT
        FROM raw_transactions
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_seq, record_id)))
    UNION ALL SELECT 'accounts', * FROM (
        SELECT source_seq, account_id AS record_id, COLUMNS(* EXCLUDE source_seq)::TEXT
        FROM raw_accounts
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_seq, record_id)))
    UNION ALL SELECT 'loans', * FROM (
        SELECT source_seq, loan_id AS record_id, COLUMNS(* EXCLUDE source_seq)::TEXT
        FROM raw_loans
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_seq, record_id)))
    UNION ALL SELECT 'customers', * FROM (
        SELECT source_seq, customer_id AS record_id, COLUMNS(* EXCLUDE source_seq)::TEXT
        FROM raw_customers
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_seq, record_id)))
    UNION ALL SELECT 'addresses', * FROM (
        SELECT source_seq, address_id AS record_id, COLUMNS(* EXCLUDE source_seq)::TEXT
        FROM raw_addresses
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_seq, record_id)))
    UNION ALL SELECT 'branches', * FROM (
        SELECT source_seq, branch_id AS record_id, COLUMNS(* EXCLUDE source_seq)::TEXT
        FROM raw_branches
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_seq, record_id)))
)
SELECT *,
       coalesce(cell, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') AS is_missing
FROM cells
