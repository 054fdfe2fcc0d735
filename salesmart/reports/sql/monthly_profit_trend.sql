-- Monthly profit per category, with the year to date and the year before.
WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_orders,
           coalesce(sum(profit), 0) AS profit
    FROM enriched_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.category, m.order_month, m.n_orders, m.profit::DOUBLE AS total_profit,
       sum(m.profit) OVER (PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month)::DOUBLE AS ytd_profit,
       earlier.profit::DOUBLE AS prior_year_profit
FROM months m
LEFT JOIN months earlier
    ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.order_month + INTERVAL 1 YEAR = m.order_month
