-- Customers recorded with two or more genders.
SELECT customer_id, count(DISTINCT gender) AS genders, count(*) AS rows FROM customer_orders GROUP BY 1 HAVING count(DISTINCT gender) >= 2
