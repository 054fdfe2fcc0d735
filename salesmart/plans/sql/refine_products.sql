-- The product dimension.
SELECT * FROM require_columns
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category, sub_category, product_name, list_price) = 1
