-- The complete raw product rows.
SELECT * FROM raw_products WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
