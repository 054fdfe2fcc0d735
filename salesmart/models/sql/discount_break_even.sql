-- The least-squares line of margin on discount per sub-category.
SELECT sub_category, count(*) AS n_lines,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(profit::DOUBLE / price, discount) END AS intercept,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(profit::DOUBLE / price, discount) END AS slope,
       CASE WHEN slope < 0 THEN -intercept / slope END AS break_even_discount
FROM enriched_lines WHERE profit IS NOT NULL AND isfinite(price) AND price > 0 AND discount BETWEEN 0 AND 1
GROUP BY sub_category
