-- Every raw order line and every correction, with parsed dates and profit in cents. Corrections have no row_id.
SELECT * EXCLUDE (order_date, profit),
       order_date AS order_text, profit AS raw_profit,
       CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND order_date NOT LIKE '%/0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS parsed_date,
       CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND ship_date NOT LIKE '%/0000'
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS shipped,
       parsed_date AS order_date, year(parsed_date)::INT AS year,
       TRY_CAST(profit::VARCHAR AS DECIMAL(38, 2)) AS profit
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_corrections)
