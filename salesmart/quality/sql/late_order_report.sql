-- Lines entered after their month had closed.
WITH lines AS (
    SELECT order_date, profit, make_timestamp(epoch_us(entered_at))::DATE AS entered,
           date_trunc('month', entered) > date_trunc('month', order_date) AS is_late
    FROM enriched_lines WHERE order_date IS NOT NULL
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_lines, count(*) FILTER (is_late) AS n_late,
       coalesce(sum(profit) FILTER (is_late), 0)::DOUBLE AS late_profit,
       max(entered - order_date)::INT AS max_delay_days
FROM lines GROUP BY ALL
