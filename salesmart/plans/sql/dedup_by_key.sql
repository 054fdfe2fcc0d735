-- The raw line that is kept of each order.
SELECT * FROM raw_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1
