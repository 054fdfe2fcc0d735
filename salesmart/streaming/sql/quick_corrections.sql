-- Lines and the corrections of their order made within 168 hours.
SELECT DISTINCT row_id, change_id, order_id, is_cancelled IS TRUE AS cancelled,
       (epoch_us(changed_at) - epoch_us(entered_at)) // 1000000 AS seconds_after
FROM raw_orders JOIN order_corrections USING (order_id)
WHERE changed_at BETWEEN entered_at AND entered_at + INTERVAL 168 HOURS
