-- Every order that is left once the latest corrections are applied.
SELECT * FROM (SELECT * FROM enriched_orders UNION ALL SELECT * FROM enriched_order_rows WHERE change_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND is_cancelled IS NOT TRUE
