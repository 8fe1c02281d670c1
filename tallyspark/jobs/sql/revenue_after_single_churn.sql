-- Customers with one cancellation before 2017-01-01, paid after it, no cancellation after it.
SELECT customer_id, sum(CASE WHEN month_of > DATE '2017-01-01' THEN revenue END) AS revenue_after
FROM subscriber_months GROUP BY customer_id
HAVING count(CASE WHEN net_attrition = -1 AND month_of < DATE '2017-01-01' THEN 1 END) = 1
   AND sum(CASE WHEN month_of > DATE '2017-01-01' THEN revenue END) > 0
   AND count(CASE WHEN net_attrition = -1 AND month_of > DATE '2017-01-01' THEN 1 END) = 0
