-- Customer ids connected through shared emails or phones, with their group's profit.
WITH RECURSIVE links AS (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM refine_customers a JOIN refine_customers b ON lower(a.email) = lower(b.email)
    UNION
    SELECT a.customer_id, b.customer_id FROM refine_customers a JOIN refine_customers b USING (phone)
), reached AS (
    SELECT customer_id, customer_id AS other FROM refine_customers
    UNION
    SELECT customer_id, target FROM reached JOIN links ON other = source
), members AS (
    SELECT customer_id, min(other) AS group_id FROM reached GROUP BY ALL
), profits AS (
    SELECT customer_id, sum(profit) AS amount FROM enriched_orders GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(amount) OVER (PARTITION BY group_id), 0)::DOUBLE AS group_profit
FROM members LEFT JOIN profits USING (customer_id)
