-- Every value of the three raw tables as text, with its row's business id. Adding zero merges both zeros.
SELECT 'raw_orders' AS source_table, *
FROM (
    SELECT order_id AS record_key, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (price + 0 AS price, discount + 0 AS discount, profit + 0 AS profit) FROM raw_orders)
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_key)))
UNION ALL
SELECT 'raw_customers', *
FROM (SELECT customer_id AS record_key, * FROM raw_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_key)))
UNION ALL
SELECT 'raw_products', *
FROM (SELECT product_id AS record_key, * REPLACE ((list_price + 0)::VARCHAR AS list_price) FROM raw_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_key)))
