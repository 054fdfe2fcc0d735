-- Orders with their customer's attributes.
SELECT order_id, customer_id, customer_name, country FROM enriched_orders
