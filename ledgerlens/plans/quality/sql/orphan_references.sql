SELECT table_name, column_name, id AS missing_id, count(*) AS row_count,
       sum(money)::DECIMAL(28, 2) AS money_total
FROM foreign_key_values
WHERE is_known IS NOT TRUE
GROUP BY ALL
