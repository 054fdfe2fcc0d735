-- The raw order lines with their year.
SELECT row_id, order_id, order_text AS order_date, ship_date, ship_mode, customer_id, product_id,
       quantity, price, discount, raw_profit AS profit, entered_at, year
FROM typed_order_rows WHERE row_id IS NOT NULL
