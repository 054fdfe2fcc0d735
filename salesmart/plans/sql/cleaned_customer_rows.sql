-- Every raw customer row and every update, with cleaned contacts beside the raw ones. Raw rows have no change_id.
SELECT * EXCLUDE (customer_name, email, phone),
       customer_name AS raw_name, email AS raw_email, phone AS raw_phone,
       trim(regexp_replace(regexp_replace(customer_name, '[^A-Za-z \t\n\x0B\f\r-]', '', 'g'),
                           '[ \t\n\x0B\f\r]+', ' ', 'g'), ' -') AS customer_name,
       CASE WHEN regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}(\r\n|\n|\r)?')
            THEN email END AS email,
       regexp_replace(lower(regexp_replace(phone, '^(\+1|001)', '')), '[^0-9x]', '', 'g') AS dialled,
       CASE WHEN regexp_matches(dialled, '^[0-9]{10}')
            THEN dialled[1:3] || '-' || dialled[4:6] || '-' || dialled[7:] END AS phone
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates)
