-- Trial customers open in more than one month.
SELECT customer_id, CAST(sum(open_subscriber) AS BIGINT) AS open_months FROM subscriber_months
WHERE lower(trim(signup_type)) = 'trial' GROUP BY 1 HAVING sum(open_subscriber) > 1
