-- The fate of every raw order row, totalled per year.
WITH fates AS (
    SELECT year, raw_profit, profit,
           CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN row_number() OVER (PARTITION BY row_id) > 1 THEN 'repeat'
                WHEN row_id > min(row_id) OVER (PARTITION BY order_id) THEN 'extra_line'
                ELSE 'kept' END AS fate
    FROM typed_order_rows WHERE row_id IS NOT NULL
)
SELECT year, fate, count(*) AS n_rows, fsum(raw_profit) FILTER (isfinite(raw_profit)) AS unrounded_profit,
       sum(profit)::DOUBLE AS total_profit
FROM fates GROUP BY ALL
