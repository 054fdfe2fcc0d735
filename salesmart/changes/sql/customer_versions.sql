-- Each customer's dimension row and all their accepted updates.
SELECT * FROM chosen_customer_rows
UNION ALL
SELECT * FROM cleaned_customer_rows WHERE change_id IS NOT NULL AND customer_id IS NOT NULL AND raw_name IS NOT NULL
