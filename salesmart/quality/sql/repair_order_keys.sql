-- Unknown ids that equal a known one but for case and outer spaces.
WITH known AS (
    SELECT 'customer' AS dimension, customer_id AS id FROM refine_customers
    UNION ALL
    SELECT 'product', product_id FROM refine_products
)
SELECT u.dimension, record_key, CASE WHEN count(*) = 1 THEN min(id) END AS suggested_key, count(*) AS n_candidates,
       n_orders, total_profit
FROM unmatched_order_keys u JOIN known ON known.dimension = u.dimension
    AND lower(trim(id, ' ')) = lower(trim(record_key, ' '))
WHERE reason = 'unknown'
GROUP BY u.dimension, record_key, n_orders, total_profit
