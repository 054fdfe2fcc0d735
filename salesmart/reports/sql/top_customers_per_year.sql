-- The ten most profitable customers of each year and category.
SELECT year, category,
       row_number() OVER (PARTITION BY year, category ORDER BY sum(profit) DESC, customer_id)::INT AS place,
       customer_id, customer_name, sum(profit)::DOUBLE AS total_profit
FROM enriched_orders WHERE customer_id IS NOT NULL AND profit IS NOT NULL
GROUP BY year, category, customer_id, customer_name
QUALIFY place <= 10
