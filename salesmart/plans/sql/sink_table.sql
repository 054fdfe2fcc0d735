-- Storing a table changes no row.
SELECT * FROM raw_customers
