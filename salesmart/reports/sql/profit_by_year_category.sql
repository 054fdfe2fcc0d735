-- Profit per year and category.
SELECT year, category, sum(profit)::DOUBLE AS total_profit FROM enriched_orders GROUP BY ALL
ORDER BY year NULLS FIRST, total_profit DESC NULLS LAST, category NULLS FIRST
