-- Every free-text value of every raw row, before and after cleaning.
WITH fields AS (
    SELECT 'addresses' AS table_name, 'street' AS column_name, source_seq, street AS raw_value
    FROM raw_addresses
    UNION ALL SELECT 'addresses', 'city', source_seq, city FROM raw_addresses
    UNION ALL SELECT 'addresses', 'country', source_seq, country FROM raw_addresses
    UNION ALL SELECT 'customers', 'first_name', source_seq, first_name FROM raw_customers
    UNION ALL SELECT 'customers', 'last_name', source_seq, last_name FROM raw_customers
    UNION ALL SELECT 'branches', 'branch_name', source_seq, branch_name FROM raw_branches
    UNION ALL SELECT 'transactions', 'description', source_seq, description FROM raw_transactions
), tidied AS (
    SELECT *,
           trim(regexp_replace(raw_value, '[\s\p{Z}\x0B\x85]+', ' ', 'g'), ' ') AS collapsed,
           CASE WHEN raw_value NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN')
                 AND collapsed NOT IN ('', 'nan', 'None') THEN collapsed END AS tidy
    FROM fields
)
SELECT table_name, column_name, source_seq, raw_value,
       CASE WHEN column_name IN ('branch_name', 'description') THEN tidy
            ELSE array_to_string(list_transform(
                regexp_extract_all(coalesce(tidy, 'Inconnu'),
                                   '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
                lambda run: upper(run[1]) || lower(run[2:])), '')
       END AS clean_value
FROM tidied
