SELECT r.customer_id, f.clean_value AS first_name, l.clean_value AS last_name,
       if(d.parsed_value <= TIMESTAMP '2024-07-01', d.parsed_value, NULL) AS date_of_birth,
       r.address_id, r.customer_type_id
FROM raw_customers r
JOIN text_fields f ON f.source_seq = r.source_seq AND f.column_name = 'first_name'
JOIN text_fields l ON l.source_seq = r.source_seq AND l.column_name = 'last_name'
JOIN parse_mixed_dates d ON d.source_seq = r.source_seq AND d.column_name = 'date_of_birth'
QUALIFY r.source_seq = min(r.source_seq) OVER (PARTITION BY r.customer_id)
