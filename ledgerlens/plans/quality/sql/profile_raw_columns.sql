WITH counts AS (
    SELECT table_name, column_name, cell, is_missing, count(*) AS n FROM raw_cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(is_missing, n, 0))::BIGINT AS missing_count,
       count(*) FILTER (NOT is_missing) AS distinct_count,
       max(if(is_missing, 0, n)) AS top_value_count,
       max(length(cell)::INT) FILTER (NOT is_missing AND NOT ends_with(column_name, '_id'))
           AS max_length
FROM counts
GROUP BY table_name, column_name
