-- Delivered files whose content equals that of one with a lesser name.
WITH files AS (
    SELECT 'order_files' AS source_table, file_name, encode(file_text) AS content FROM order_files
    UNION ALL SELECT 'product_files', file_name, encode(file_text) FROM product_files
    UNION ALL SELECT 'customer_workbooks', file_name, file_bytes FROM customer_workbooks
)
SELECT source_table, file_name, min(file_name) OVER (PARTITION BY source_table, content) AS copy_of,
       octet_length(content) AS n_bytes
FROM files WHERE n_bytes > 0 QUALIFY file_name <> copy_of
