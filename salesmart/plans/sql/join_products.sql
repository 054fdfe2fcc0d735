-- Orders with their product's attributes.
SELECT order_id, product_id, category, sub_category FROM enriched_orders
