WITH fields AS (
    SELECT 'accounts' AS table_name, 'balance' AS column_name, source_seq, balance AS raw_value
    FROM raw_accounts
    UNION ALL SELECT 'loans', 'principal_amount', source_seq, principal_amount FROM raw_loans
    UNION ALL SELECT 'loans', 'interest_rate', source_seq, interest_rate FROM raw_loans
    UNION ALL SELECT 'transactions', 'amount', source_seq, amount FROM raw_transactions
), numerals AS (
    SELECT *, regexp_extract(replace(replace(raw_value, ',', ''), ' ', ''),
                             '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS numeral
    FROM fields
)
SELECT table_name, column_name, source_seq,
       CASE WHEN column_name = 'interest_rate'
            THEN TRY_CAST(numeral AS DECIMAL(9, 6))::DECIMAL(22, 6)
            ELSE TRY_CAST(numeral AS DECIMAL(18, 2))::DECIMAL(22, 6) END AS parsed_value,
       CASE WHEN parsed_value IS NOT NULL THEN 'ok'
            WHEN coalesce(raw_value, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN 'missing'
            ELSE 'unreadable' END AS outcome
FROM numerals
