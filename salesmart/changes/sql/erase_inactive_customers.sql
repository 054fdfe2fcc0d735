-- Per table and customer, the personal values before and after those without a line since 2023 are erased.
WITH stored AS (
    SELECT 'customers' AS table_name, customer_id, [customer_name, email, phone, address] AS personal,
           NULL::DECIMAL(38, 2) AS amount
    FROM raw_customers
    UNION ALL SELECT 'refined_customers', customer_id, [customer_name, email, phone, address], NULL FROM refine_customers
    UNION ALL SELECT 'detailed_orders', customer_id, [customer_name], profit FROM enriched_orders
    UNION ALL SELECT 'aggr_profit_analysis', customer_id, [customer_name], total_profit::DECIMAL(38, 2) FROM profit_summary
), active AS (
    SELECT DISTINCT customer_id, true AS is_recent FROM raw_orders WHERE entered_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
)
SELECT table_name, customer_id, is_recent IS NOT NULL AS is_active, count(*) AS n_rows,
       sum(list_count(personal))::BIGINT AS values_before,
       sum(if(is_recent, list_count(personal), 0))::BIGINT AS values_after, sum(amount)::DOUBLE AS total_profit
FROM stored LEFT JOIN active USING (customer_id) GROUP BY ALL
