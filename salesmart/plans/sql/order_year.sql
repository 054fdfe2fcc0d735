-- Every raw line's year.
SELECT row_id, year FROM typed_order_rows WHERE row_id IS NOT NULL
