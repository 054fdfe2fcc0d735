-- The typed lines and corrections that name an order, with their customer's and product's attributes.
SELECT t.*, c.customer_name, c.country, c.segment, p.category, p.sub_category, p.product_name
FROM typed_order_rows t
LEFT JOIN refine_customers c USING (customer_id)
LEFT JOIN refine_products p USING (product_id)
WHERE order_id IS NOT NULL
