WITH signs AS (
    SELECT vec_id, list_filter(range(1, len(embedding) + 1), lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS bits
    FROM embeddings WHERE len(embedding) > 0),
distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
           (len(q.bits) + len(r.bits) - 2 * len(list_intersect(q.bits, r.bits)))::INTEGER AS distance
    FROM signs q JOIN signs r ON q.vec_id <> r.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INTEGER AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10
