-- Every order line once.
SELECT * FROM enriched_order_rows WHERE row_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY row_id) = 1
