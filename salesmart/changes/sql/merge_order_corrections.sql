-- The order fact after corrections.
SELECT order_id, order_date, ship_date, ship_mode, quantity, price, discount, profit::DOUBLE AS profit,
       customer_id, customer_name, country, category, sub_category, year
FROM corrected_orders
