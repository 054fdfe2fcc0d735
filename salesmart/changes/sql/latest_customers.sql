-- The latest version of every customer.
SELECT customer_id, customer_name, email, phone, country, city, segment, address, changed_at
FROM customer_versions
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
