-- The one complete raw row that is kept of each customer.
SELECT * FROM cleaned_customer_rows
WHERE change_id IS NULL AND customer_id IS NOT NULL AND raw_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY raw_name, raw_email, raw_phone, country, city, segment, address) = 1
