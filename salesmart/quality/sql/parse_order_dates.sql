-- Each distinct date text and what it parses to.
SELECT column_name, date_text, parsed_date, year(parsed_date)::INT AS year, count(*) AS n_rows
FROM (
    SELECT 'order_date' AS column_name, order_text AS date_text, parsed_date, row_id FROM typed_order_rows
    UNION ALL
    SELECT 'ship_date', ship_date, shipped, row_id FROM typed_order_rows
)
WHERE row_id IS NOT NULL GROUP BY ALL
