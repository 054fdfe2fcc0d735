-- The live totals per customer and year once all corrections are in.
SELECT customer_id, year, count(*) AS n_orders, sum(profit)::DOUBLE AS total_profit FROM corrected_orders GROUP BY ALL
