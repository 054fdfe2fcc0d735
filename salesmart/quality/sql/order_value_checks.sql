-- Each order line's failed checks.
WITH checked AS (
    SELECT row_id, unnest([
        CASE WHEN order_date IS NULL THEN 'bad_order_date' END,
        CASE WHEN ship_date IS NOT NULL AND shipped IS NULL THEN 'bad_ship_date' END,
        CASE WHEN shipped < order_date THEN 'shipped_before_ordered' END,
        CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
        CASE WHEN isnan(discount) OR discount < 0 OR discount > 1 THEN 'discount_out_of_range' END,
        CASE WHEN raw_profit IS NULL OR NOT isfinite(raw_profit) THEN 'missing_profit' END
    ]) AS check_name, order_id
    FROM typed_order_rows WHERE row_id IS NOT NULL
)
SELECT DISTINCT * FROM checked WHERE check_name IS NOT NULL
