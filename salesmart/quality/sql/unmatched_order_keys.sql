-- Ids that orders use but the dimensions lack.
WITH unmatched AS (
    SELECT 'customer' AS dimension, customer_id AS record_key, profit,
           customer_id IN (SELECT customer_id FROM raw_customers) AS is_listed
    FROM enriched_orders ANTI JOIN refine_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, profit, product_id IN (SELECT product_id FROM raw_products)
    FROM enriched_orders ANTI JOIN refine_products USING (product_id)
)
SELECT dimension, record_key,
       CASE WHEN record_key IS NULL THEN 'null_key' WHEN is_listed THEN 'incomplete' ELSE 'unknown' END AS reason,
       count(*) AS n_orders, sum(profit)::DOUBLE AS total_profit
FROM unmatched GROUP BY ALL
