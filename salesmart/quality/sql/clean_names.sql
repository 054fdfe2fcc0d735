-- Names before and after cleaning.
SELECT customer_id, raw_name, customer_name FROM cleaned_customer_rows WHERE change_id IS NULL
