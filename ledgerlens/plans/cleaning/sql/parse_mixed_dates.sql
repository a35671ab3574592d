WITH fields AS (
    SELECT 'customers' AS table_name, 'date_of_birth' AS column_name, source_seq,
           date_of_birth AS raw_value
    FROM raw_customers
    UNION ALL SELECT 'accounts', 'opening_date', source_seq, opening_date FROM raw_accounts
    UNION ALL SELECT 'loans', 'start_date', source_seq, start_date FROM raw_loans
    UNION ALL SELECT 'loans', 'estimated_end_date', source_seq, estimated_end_date FROM raw_loans
    UNION ALL SELECT 'transactions', 'transaction_date', source_seq, transaction_date
    FROM raw_transactions
), parts AS (
    SELECT *, unnest(regexp_extract(
        trim(raw_value, ' '),
        '^(\d+)[-/.](\d\d?)[-/.](\d+)'
            || '(?:[ T]((?:[01]?\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?)?$',
        ['a', 'b', 'c', 'clock', 'secs']))
    FROM fields
), readings AS (
    SELECT *,
           ' ' || coalesce(nullif(clock, ''), '0:00') || coalesce(nullif(secs, ''), ':00') AS hms,
           length(a) <= 2 AND length(c) = 4 AND c BETWEEN '1678' AND '2261' AS year_is_last,
           CASE WHEN length(a) = 4 AND length(c) <= 2 AND a BETWEEN '1678' AND '2261'
                THEN TRY_CAST(concat_ws('-', a, b, c) || hms AS TIMESTAMP) END AS year_first,
           CASE WHEN year_is_last
                THEN TRY_CAST(concat_ws('-', c, a, b) || hms AS TIMESTAMP) END AS month_first,
           CASE WHEN year_is_last
                THEN TRY_CAST(concat_ws('-', c, b, a) || hms AS TIMESTAMP) END AS day_first
    FROM parts
)
SELECT table_name, column_name, source_seq,
       coalesce(year_first, month_first, day_first) AS parsed_value,
       CASE WHEN year_first IS NOT NULL THEN 'year_first'
            WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first' END AS reading,
       coalesce(month_first <> day_first, false) AS is_ambiguous
FROM readings
