-- Customers open in some month but with revenue sum exactly zero.
SELECT customer_id, CAST(sum(open_subscriber) AS BIGINT) AS open_months FROM subscriber_months GROUP BY 1
HAVING sum(revenue) = 0 AND sum(open_subscriber) > 0
