-- The corrected orders of each year before and after, by what happened to them.
WITH states AS (
    SELECT order_id, year, -profit AS amount, false AS is_after FROM enriched_orders
    UNION ALL
    SELECT order_id, year, profit, true FROM corrected_orders
), changes AS (
    SELECT year, sum(amount) AS amount,
           CASE WHEN count(*) = 2 THEN 'amended'
                WHEN count(*) OVER (PARTITION BY order_id) = 2 THEN if(bool_or(is_after), 'moved_in', 'moved_out')
                ELSE if(bool_or(is_after), 'added', 'cancelled') END AS effect
    FROM states SEMI JOIN order_corrections USING (order_id) GROUP BY order_id, year
)
SELECT year, effect, count(*) AS n_orders, coalesce(sum(amount), 0)::DOUBLE AS profit_change FROM changes GROUP BY ALL
