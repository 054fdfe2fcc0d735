-- Customers of one town whose names are at most one edit apart.
WITH similar_pairs AS (
    SELECT a.customer_id, a.customer_name, b.customer_id AS other,
           levenshtein(lower(a.customer_name), lower(b.customer_name))::INT AS distance
    FROM refine_customers a JOIN refine_customers b USING (country, city)
    WHERE a.customer_id <> b.customer_id AND a.customer_name <> '' AND b.customer_name <> ''
      AND abs(length(a.customer_name) - length(b.customer_name)) <= 1
)
SELECT customer_id, customer_name, count(*) AS n_similar, first(other ORDER BY distance, other) AS best_match_id,
       min(distance) AS edits
FROM similar_pairs WHERE distance <= 1 GROUP BY ALL
