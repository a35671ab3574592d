-- The first delivered row of each transaction, typed.
SELECT r.source_seq, r.transaction_id, r.account_origin_id, r.account_destination_id,
       r.transaction_type_id, n.parsed_value::DECIMAL(18, 2) AS amount,
       d.parsed_value AS transaction_date, r.branch_id, t.clean_value AS description
FROM raw_transactions r
JOIN parse_number_text n ON n.source_seq = r.source_seq AND n.column_name = 'amount'
JOIN parse_mixed_dates d ON d.source_seq = r.source_seq AND d.column_name = 'transaction_date'
JOIN text_fields t ON t.source_seq = r.source_seq AND t.column_name = 'description'
QUALIFY r.source_seq = min(r.source_seq) OVER (PARTITION BY r.transaction_id)
