-- The profit aggregate after corrections, with each group's total before them.
SELECT year, category, sub_category, customer_id, customer_name,
       (sum(profit) FILTER (is_current))::DOUBLE AS total_profit,
       (sum(profit) FILTER (NOT is_current))::DOUBLE AS previous_profit
FROM (SELECT true AS is_current, * FROM corrected_orders UNION ALL SELECT false, * FROM enriched_orders)
GROUP BY ALL HAVING bool_or(is_current)
