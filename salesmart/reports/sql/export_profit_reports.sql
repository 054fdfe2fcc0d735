-- The four profit reports, stacked, with each row's position in its report.
SELECT report, line_no, year, category, customer_id, customer_name, total_profit
FROM (
    SELECT 'year' AS report, row_number() OVER (ORDER BY year NULLS FIRST) AS line_no, *
    FROM profit_by_year
    UNION ALL BY NAME
    SELECT 'year_category' AS report,
           row_number() OVER (ORDER BY year NULLS FIRST, total_profit DESC, category NULLS FIRST) AS line_no, *
    FROM profit_by_year_category
    UNION ALL BY NAME
    SELECT 'customer' AS report, row_number() OVER (ORDER BY total_profit DESC, customer_id NULLS FIRST) AS line_no, *
    FROM profit_by_customer
    UNION ALL BY NAME
    SELECT 'customer_year' AS report,
           row_number() OVER (ORDER BY total_profit DESC, customer_id NULLS FIRST, year NULLS FIRST) AS line_no, *
    FROM profit_by_customer_year
)
