-- Profitable customers in rank order, with their running share of profit.
WITH totals AS (
    SELECT customer_id, sum(profit) AS amount FROM enriched_orders WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, row_number() OVER best_first AS place, amount::DOUBLE AS total_profit,
       (sum(amount) OVER best_first)::DOUBLE AS running_profit,
       running_profit / (sum(amount) OVER ())::DOUBLE AS running_share
FROM totals WHERE amount > 0
WINDOW best_first AS (ORDER BY amount DESC, customer_id)
