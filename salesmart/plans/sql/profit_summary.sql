-- The profit aggregate.
SELECT year, category, sub_category, customer_id, customer_name, sum(profit)::DOUBLE AS total_profit
FROM enriched_orders GROUP BY ALL
