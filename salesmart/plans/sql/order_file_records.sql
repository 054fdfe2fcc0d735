-- The objects in all sound JSON order files, each as a map from normalized key to text.
WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document FROM order_files
), lists AS (
    SELECT file_name,
           CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN document -> '$[*]' END AS objects
    FROM documents
), objects AS (
    SELECT file_name, unnest(objects) AS object FROM lists
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN objects])
)
SELECT file_name,
       map([lower(translate(trim(key), ' -()', '__')) FOR key IN json_keys(object)], object ->> '$.*') AS record
FROM objects
