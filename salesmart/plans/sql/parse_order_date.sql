-- Every raw line's order date, as text and as a date.
SELECT row_id, order_text AS order_date, parsed_date FROM typed_order_rows WHERE row_id IS NOT NULL
