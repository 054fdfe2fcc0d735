-- The fact at line grain.
SELECT row_id, order_id, order_date, ship_date, ship_mode, quantity, price, discount, profit::DOUBLE AS profit,
       customer_id, customer_name, country, product_id, category, sub_category, year
FROM enriched_lines
