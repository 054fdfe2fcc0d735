-- Ids and columns in which repeated rows disagree.
SELECT source_table, record_key, column_name, count(DISTINCT [value]) AS n_values, count(*) AS n_rows
FROM raw_cells WHERE source_table <> 'raw_orders' AND record_key IS NOT NULL
GROUP BY ALL HAVING n_values > 1
