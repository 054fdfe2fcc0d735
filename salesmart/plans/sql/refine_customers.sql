-- The customer dimension.
SELECT customer_id, customer_name, email, phone, country, city, segment, address FROM chosen_customer_rows
