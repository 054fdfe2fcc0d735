-- Profit by the country that held when each order was entered.
SELECT year, h.country, count(*) AS n_orders, sum(profit)::DOUBLE AS total_profit
FROM enriched_orders o
LEFT JOIN customer_history h ON h.customer_id = o.customer_id
    AND entered_at >= coalesce(valid_from, '-infinity') AND entered_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
