-- Orders whose customer is known only from the updates.
SELECT order_id, customer_id, c.customer_name, c.country, year, profit
FROM order_fact ANTI JOIN refine_customers USING (customer_id) JOIN latest_customers c USING (customer_id)
