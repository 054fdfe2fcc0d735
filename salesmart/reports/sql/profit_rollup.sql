-- Profit by year, category and sub-category, with subtotals.
SELECT (3 - grouping(year) - grouping(category) - grouping(sub_category))::INT AS depth, year, category, sub_category,
       count(*) AS n_orders, sum(profit)::DOUBLE AS total_profit
FROM enriched_orders GROUP BY ROLLUP (year, category, sub_category)
