-- Sets of sub-categories in at least one in 500 orders and at least three, grown one member at a time.
WITH RECURSIVE entries AS (
    SELECT DISTINCT order_id, sub_category FROM basket_entries JOIN refine_products USING (product_id)
), baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM entries
), contained AS (
    SELECT order_id, [sub_category] AS members FROM entries
    UNION ALL
    SELECT c.order_id, list_append(c.members, e.sub_category)
    FROM contained c JOIN entries e ON e.order_id = c.order_id AND e.sub_category > c.members[-1]
    QUALIFY 500 * count(*) OVER (PARTITION BY c.members, e.sub_category) >= (SELECT greatest(n, 1500) FROM baskets)
)
SELECT array_to_string(members, ' | ') AS sub_categories, len(members)::INT AS set_size, count(*) AS n_orders,
       count(*) / (SELECT n FROM baskets) AS support
FROM contained GROUP BY members HAVING 500 * count(*) >= (SELECT greatest(n, 1500) FROM baskets)
