WITH checked AS (
    SELECT r.source_seq, r.transaction_id, concat_ws(',',
        if(r.source_seq > min(r.source_seq) OVER (PARTITION BY transaction_id),
           'repeated_id', NULL),
        if(n.outcome = 'unreadable', 'bad_amount', NULL),
        if(d.parsed_value IS NULL
           AND transaction_date NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'),
           'bad_date', NULL),
        if(account_origin_id NOT IN (SELECT account_id FROM raw_accounts), 'unknown_origin', NULL),
        if(account_destination_id NOT IN (SELECT account_id FROM raw_accounts),
           'unknown_destination', NULL),
        if(transaction_type_id NOT IN (SELECT transaction_type_id FROM transaction_types),
           'unknown_type', NULL),
        if(branch_id NOT IN (SELECT branch_id FROM raw_branches), 'unknown_branch', NULL),
        if(length(t.clean_value) > 200, 'long_description', NULL)) AS reasons
    FROM raw_transactions r
    JOIN parse_number_text n ON n.source_seq = r.source_seq AND n.column_name = 'amount'
    JOIN parse_mixed_dates d ON d.source_seq = r.source_seq AND d.column_name = 'transaction_date'
    JOIN text_fields t ON t.source_seq = r.source_seq AND t.column_name = 'description'
)
SELECT * FROM checked WHERE reasons <> ''
