-- Products whose lines add up to a loss.
SELECT product_id, product_name, category, sub_category, count(*) AS n_lines, count(*) FILTER (profit < 0) AS n_losses,
       sum(profit)::DOUBLE AS total_profit,
       coalesce(sum(profit) FILTER (isfinite(discount) AND discount > 0), 0)::DOUBLE AS discounted_profit
FROM enriched_lines WHERE product_id IS NOT NULL AND profit IS NOT NULL
GROUP BY ALL HAVING sum(profit) < 0
