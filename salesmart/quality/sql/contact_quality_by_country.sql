-- What the cleaning changes and rejects, per country.
SELECT country, count(*) AS n_customers,
       count(*) FILTER (customer_name <> raw_name) AS names_changed,
       count(*) FILTER (customer_name = '') AS names_empty,
       count(*) - count(raw_email) AS emails_missing, count(raw_email) - count(email) AS emails_rejected,
       count(*) - count(raw_phone) AS phones_missing, count(raw_phone) - count(phone) AS phones_rejected,
       count(*) FILTER (email IS NULL AND phone IS NULL) AS n_unreachable
FROM chosen_customer_rows GROUP BY country
