-- Profit per year.
SELECT year, sum(profit)::DOUBLE AS total_profit FROM enriched_orders GROUP BY ALL ORDER BY year NULLS FIRST
