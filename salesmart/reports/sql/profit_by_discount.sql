-- Revenue, profit and margin per category and percent of discount.
WITH priced AS (
    SELECT category, profit, TRY_CAST(price::VARCHAR AS DECIMAL(38, 2)) AS amount,
           CASE WHEN discount BETWEEN 0 AND 1 THEN (discount::VARCHAR::DECIMAL(3, 2) * 100)::INT END AS discount_pct
    FROM enriched_lines
)
SELECT category, discount_pct, count(*) AS n_lines, count(*) FILTER (profit < 0) AS n_losses,
       sum(amount)::DOUBLE AS revenue, sum(profit)::DOUBLE AS total_profit, total_profit / nullif(revenue, 0) AS margin
FROM priced WHERE amount IS NOT NULL AND profit IS NOT NULL GROUP BY category, discount_pct
