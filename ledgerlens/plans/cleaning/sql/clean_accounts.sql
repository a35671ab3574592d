SELECT r.account_id, r.customer_id, r.account_type_id, r.account_status_id,
       n.parsed_value::DECIMAL(18, 2) AS balance,
       if(d.parsed_value <= TIMESTAMP '2024-07-01', d.parsed_value, NULL) AS opening_date,
       NOT EXISTS (FROM raw_customers c WHERE c.customer_id = r.customer_id) AS is_orphan_customer
FROM raw_accounts r
JOIN parse_number_text n ON n.source_seq = r.source_seq AND n.column_name = 'balance'
JOIN parse_mixed_dates d ON d.source_seq = r.source_seq AND d.column_name = 'opening_date'
QUALIFY r.source_seq = min(r.source_seq) OVER (PARTITION BY r.account_id)
