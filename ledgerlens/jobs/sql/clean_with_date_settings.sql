WITH fields AS (
    SELECT 'customers' AS table_name, customer_id AS record_id, 'date_of_birth' AS column_name,
           source_seq, date_of_birth AS raw_value
    FROM raw_customers
    UNION ALL SELECT 'accounts', account_id, 'opening_date', source_seq, opening_date
    FROM raw_accounts
    UNION ALL SELECT 'loans', loan_id, 'start_date', source_seq, start_date FROM raw_loans
    UNION ALL SELECT 'loans', loan_id, 'estimated_end_date', source_seq, estimated_end_date
    FROM raw_loans
    UNION ALL SELECT 'transactions', transaction_id, 'transaction_date', source_seq, transaction_date
    FROM raw_transactions
    UNION ALL
    SELECT 'fallback_transactions', transaction_id, 'transaction_date', source_seq, transaction_date
    FROM fallback_transactions
), kept AS (
    FROM fields QUALIFY source_seq = min(source_seq) OVER (PARTITION BY table_name, record_id)
), parts AS (
    SELECT *, unnest(regexp_extract(
        trim(raw_value, ' '),
        '^(.*?)(?:[ T]((?:[01]?\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?)?$',
        ['written', 'clock', 'secs']))
    FROM kept
), readings AS (
    SELECT *, translate(written, '/.', '--') AS dashed,
           (coalesce(nullif(clock, ''), '0:00') || coalesce(nullif(secs, ''), ':00'))::INTERVAL AS hms,
           if(dashed ~ '^\d{4}-\d\d?-\d\d?$', try_strptime(dashed, '%Y-%m-%d'), NULL) AS year_first,
           if(dashed ~ '^\d\d?-\d\d?-\d{4}$', try_strptime(dashed, '%m-%d-%Y'), NULL) AS month_first,
           if(dashed ~ '^\d\d?-\d\d?-\d{4}$', try_strptime(dashed, '%d-%m-%Y'), NULL) AS day_first,
           CASE WHEN written ~ '^\d{8}$' THEN try_strptime(written, '%Y%m%d')
                WHEN written ~ '^\d\d? [A-Za-z]{3} \d{4}$' THEN try_strptime(written, '%d %b %Y')
                WHEN written ~ '^[A-Za-z]+ \d\d?, \d{4}$' THEN try_strptime(written, '%B %d, %Y')
           END AS spelled
    FROM parts
), both_ways AS (
    SELECT *, coalesce(year_first, month_first, day_first) + hms AS old_time,
           coalesce(year_first, day_first, month_first, spelled) + hms AS new_time,
           if(table_name IN ('customers', 'accounts'),
              TIMESTAMP '2024-07-01', TIMESTAMP '2261-12-31 23:59:59.999999') AS latest
    FROM readings
)
SELECT table_name, record_id, column_name,
       if(old_time BETWEEN TIMESTAMP '1678-01-01' AND latest, old_time, NULL) AS old_value,
       if(new_time BETWEEN TIMESTAMP '1678-01-01' AND latest, new_time, NULL) AS new_value
FROM both_ways
WHERE old_value IS DISTINCT FROM new_value
