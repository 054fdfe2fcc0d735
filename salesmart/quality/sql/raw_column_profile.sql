-- Nulls, distinct values, empty texts and the longest text of every raw column.
WITH columns AS (
    SELECT 'raw_orders' AS source_table, column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_customers', column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', column_name, column_type FROM (DESCRIBE raw_products)
)
SELECT source_table, column_name, count(cell.column_name) AS n_rows, n_rows - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (value = '') END AS n_empty,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(value))::INT END AS max_length
FROM columns LEFT JOIN raw_cells cell USING (source_table, column_name)
GROUP BY source_table, column_name, column_type
