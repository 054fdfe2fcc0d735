-- Pairs of products that share at least three orders.
WITH entries AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_entries)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM entries) / (a.n * b.n) AS lift
FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3
