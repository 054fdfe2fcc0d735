-- The raw order table.
SELECT record['row_id']::BIGINT AS row_id, record['order_id'] AS order_id, record['order_date'] AS order_date,
       record['ship_date'] AS ship_date, record['ship_mode'] AS ship_mode, record['customer_id'] AS customer_id,
       record['product_id'] AS product_id, record['quantity']::BIGINT AS quantity, record['price']::DOUBLE AS price,
       record['discount']::DOUBLE AS discount, record['profit']::DOUBLE AS profit
FROM order_file_records
