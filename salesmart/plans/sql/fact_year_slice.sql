-- One year of the order fact.
SELECT * FROM order_fact WHERE year = 2023
