WITH cells AS (
    SELECT * FROM raw_cells WHERE table_name NOT IN ('addresses', 'branches')
    QUALIFY count(*) OVER (PARTITION BY table_name, record_id, column_name) > 1
), whole_rows AS (
    SELECT table_name, record_id, source_seq, list(cell ORDER BY column_name) AS content
    FROM cells GROUP BY ALL
), differing AS (
    SELECT table_name, record_id, column_name FROM cells
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT table_name, record_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(source_seq) AS kept_source_seq,
       (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM differing d
        WHERE d.table_name = w.table_name AND d.record_id = w.record_id) AS differing_columns
FROM whole_rows w
GROUP BY table_name, record_id
