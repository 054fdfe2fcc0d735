-- Email addresses before and after validation.
SELECT customer_id, raw_email, email FROM cleaned_customer_rows WHERE change_id IS NULL
