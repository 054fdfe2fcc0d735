-- Customers by the month of their first order, followed through later months.
WITH dated AS (
    SELECT customer_id, order_date, profit,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM enriched_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS n_customers, cohort_size, n_customers / cohort_size AS retention,
       sum(profit)::DOUBLE AS total_profit
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
