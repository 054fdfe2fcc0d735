-- Every raw line's profit, as given and in cents.
SELECT row_id, raw_profit AS profit, t.profit::DOUBLE AS rounded_profit FROM typed_order_rows t WHERE row_id IS NOT NULL
