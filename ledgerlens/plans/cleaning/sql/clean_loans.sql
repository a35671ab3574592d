SELECT r.loan_id, r.account_id, r.loan_status_id,
       p.parsed_value::DECIMAL(18, 2) AS principal_amount,
       i.parsed_value::DECIMAL(9, 6) AS interest_rate,
       s.parsed_value AS start_date, e.parsed_value AS estimated_end_date,
       NOT EXISTS (FROM raw_accounts a WHERE a.account_id = r.account_id) AS is_orphan_account
FROM raw_loans r
JOIN parse_number_text p ON p.source_seq = r.source_seq AND p.column_name = 'principal_amount'
JOIN parse_number_text i ON i.source_seq = r.source_seq AND i.column_name = 'interest_rate'
JOIN parse_mixed_dates s ON s.source_seq = r.source_seq AND s.column_name = 'start_date'
JOIN parse_mixed_dates e ON e.source_seq = r.source_seq AND e.column_name = 'estimated_end_date'
QUALIFY r.source_seq = min(r.source_seq) OVER (PARTITION BY r.loan_id)
