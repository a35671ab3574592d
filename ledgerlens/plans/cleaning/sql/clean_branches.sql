SELECT DISTINCT r.branch_id, t.clean_value AS branch_name, r.address_id
FROM raw_branches r
JOIN text_fields t ON t.source_seq = r.source_seq AND t.column_name = 'branch_name'
