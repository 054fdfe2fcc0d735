WITH RECURSIVE shingled AS (
    SELECT doc_id, list_distinct(list_transform(
               range(1, 1 + greatest(len(words) - 4, least(len(words), 1))),
               lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles
    FROM document_words),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM shingled
    UNION SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.other_id)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id
FROM shingled JOIN reachable USING (doc_id) GROUP BY doc_id
