-- The wait for shipping per year and ship mode.
WITH groups AS (
    SELECT year, ship_mode, count(*) AS n_orders, count(*) FILTER (shipped >= order_date) AS n_timed,
           list_sort(list((shipped - order_date)::INT) FILTER (shipped >= order_date)) AS waits
    FROM enriched_orders GROUP BY ALL
)
SELECT year, ship_mode, n_orders, n_timed, list_avg(waits) AS mean_days, waits[(n_timed + 1) // 2] AS median_days,
       waits[(95 * n_timed + 99) // 100] AS p95_days, waits[n_timed] AS max_days
FROM groups
