-- Lines more than three spreads outside their sub-category's quartiles.
WITH quartiles AS (
    SELECT sub_category, list(profit ORDER BY profit)[(count(*) + 3) // 4] AS low,
           list(profit ORDER BY profit)[(3 * count(*) + 3) // 4] AS high
    FROM enriched_lines WHERE profit IS NOT NULL GROUP BY sub_category
)
SELECT row_id, order_id, l.sub_category, l.profit::DOUBLE AS profit, low::DOUBLE AS q1, high::DOUBLE AS q3,
       CASE WHEN l.profit < low THEN 'low' ELSE 'high' END AS side
FROM enriched_lines l JOIN quartiles q ON l.sub_category IS NOT DISTINCT FROM q.sub_category
WHERE l.profit NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
