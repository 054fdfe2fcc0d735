-- Profit per customer.
SELECT customer_id, customer_name, sum(profit)::DOUBLE AS total_profit FROM enriched_orders GROUP BY ALL
ORDER BY total_profit DESC NULLS LAST, customer_id NULLS FIRST
