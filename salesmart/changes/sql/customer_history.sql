-- Dated versions of each customer's name, country and segment.
WITH versions AS (
    SELECT customer_id, changed_at AS valid_from, customer_name, country, segment FROM customer_versions
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY [customer_name, country, segment] IS DISTINCT FROM
        lag([customer_name, country, segment]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       customer_name, country, segment, valid_to IS NULL AS is_current
FROM changes
