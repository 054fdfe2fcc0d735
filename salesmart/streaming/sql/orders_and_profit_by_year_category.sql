-- The live totals per year and category once all lines are in.
SELECT year, category, count(*) AS n_orders, sum(profit)::DOUBLE AS total_profit FROM enriched_orders GROUP BY ALL
