-- Profit with incomplete orders labelled, and with them removed.
SELECT policy, year, coalesce(category, 'NaN') AS category, coalesce(sub_category, 'NaN') AS sub_category,
       count(*) AS n_orders, count(*) FILTER (customer_name IS NULL) AS n_unnamed, sum(profit)::DOUBLE AS total_profit
FROM (
    SELECT 'label' AS policy, * FROM enriched_orders
    UNION ALL
    SELECT 'remove', * FROM enriched_orders
    WHERE customer_name IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
)
GROUP BY ALL
