-- A table read by name holds what was stored in it.
SELECT * FROM raw_products
