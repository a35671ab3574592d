SELECT issue, issue_count FROM quality_report WHERE table_name = 'transactions'
UNION ALL
SELECT 'rows_read', count(*) FROM raw_transactions
