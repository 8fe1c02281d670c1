-- (customer, month) keys on two or more panel rows.
SELECT customer_id, month_of, count(*) AS row_count FROM subscriber_months GROUP BY 1, 2 HAVING count(*) > 1
