-- The customer dimension after updates, with what happened to each row.
SELECT new.*,
       CASE WHEN old.customer_id IS NULL THEN 'inserted' WHEN new IS DISTINCT FROM old THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT * EXCLUDE changed_at FROM latest_customers) new
LEFT JOIN refine_customers old ON old.customer_id = new.customer_id
