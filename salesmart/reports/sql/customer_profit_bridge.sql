-- Every customer in every year with orders, by whether they ordered in it and in the year before.
WITH yearly AS (
    SELECT customer_id, year, sum(profit) AS profit FROM enriched_orders
    WHERE customer_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT customer_id, min(year) AS first_year, unnest((SELECT list(DISTINCT year) FROM yearly)) AS listed_year
    FROM yearly GROUP BY customer_id
)
SELECT listed_year AS year,
       CASE WHEN this.year IS NULL THEN 'lost' WHEN earlier.year IS NOT NULL THEN 'retained'
            WHEN listed_year = first_year THEN 'new' ELSE 'returned' END AS movement,
       count(*) AS n_customers, coalesce(sum(earlier.profit), 0)::DOUBLE AS prior_year_profit,
       coalesce(sum(this.profit), 0)::DOUBLE AS total_profit
FROM grid
LEFT JOIN yearly this ON this.customer_id = grid.customer_id AND this.year = listed_year
LEFT JOIN yearly earlier ON earlier.customer_id = grid.customer_id AND earlier.year = listed_year - 1
WHERE this.year IS NOT NULL OR earlier.year IS NOT NULL
GROUP BY ALL
