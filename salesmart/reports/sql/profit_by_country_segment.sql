-- Orders, buyers, losses and profit per year, country and segment.
SELECT year, country, segment, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (profit < 0) AS n_losses, sum(profit)::DOUBLE AS total_profit
FROM enriched_orders GROUP BY ALL
