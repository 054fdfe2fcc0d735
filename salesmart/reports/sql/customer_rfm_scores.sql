-- Scores from 1 to 5 on recency, order count and profit.
WITH activity AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days, count(*) AS n_orders,
           coalesce(sum(profit), 0) AS amount
    FROM enriched_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, n_orders, amount::DOUBLE AS total_profit,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS profit_score
FROM activity
