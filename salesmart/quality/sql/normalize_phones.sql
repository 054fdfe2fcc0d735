-- Phone numbers before and after normalization.
SELECT customer_id, raw_phone, phone FROM cleaned_customer_rows WHERE change_id IS NULL
