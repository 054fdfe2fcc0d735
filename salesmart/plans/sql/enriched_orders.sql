-- The first line of every order.
SELECT * FROM enriched_lines QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1
