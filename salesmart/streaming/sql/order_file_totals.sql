-- Records, orders and profit per JSON order file.
SELECT file_name, count(*) AS n_records, count(DISTINCT record['order_id']) AS n_orders,
       sum(TRY_CAST(record['profit'] AS DECIMAL(38, 2)))::DOUBLE AS total_profit
FROM order_file_records GROUP BY file_name
