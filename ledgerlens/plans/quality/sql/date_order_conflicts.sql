WITH pairs(table_name, record_id, conflict, should_be_first, should_be_second) AS (
    SELECT 'accounts', account_id, 'opened_before_birth', date_of_birth::DATE, opening_date::DATE
    FROM clean_accounts JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT 'loans', loan_id, 'ends_before_start', start_date::DATE, estimated_end_date::DATE
    FROM clean_loans
    UNION ALL
    SELECT 'loans', loan_id, 'starts_before_opening', opening_date::DATE, start_date::DATE
    FROM clean_loans JOIN clean_accounts USING (account_id)
    UNION ALL
    SELECT 'transactions', transaction_id, 'paid_before_opening', opening_date::DATE,
           transaction_date::DATE
    FROM clean_transactions JOIN clean_accounts ON account_id = account_origin_id
)
SELECT * FROM pairs WHERE should_be_first > should_be_second
