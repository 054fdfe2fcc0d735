-- Profit per customer and year.
SELECT customer_id, customer_name, year, sum(profit)::DOUBLE AS total_profit FROM enriched_orders GROUP BY ALL
ORDER BY total_profit DESC NULLS LAST, customer_id NULLS FIRST, year NULLS FIRST
