-- Lines and profit per category in the seven days from each midnight UTC.
WITH windowed AS (
    SELECT to_timestamp((floor(epoch(entered_at) / 86400) - unnest(range(7))) * 86400) AS window_start, category, profit
    FROM enriched_lines
)
SELECT window_start, category, count(*) AS n_lines, sum(profit)::DOUBLE AS total_profit FROM windowed GROUP BY ALL
