-- Trial customers never open and never new.
SELECT customer_id FROM subscriber_months WHERE lower(trim(signup_type)) = 'trial' GROUP BY 1
HAVING sum(open_subscriber) = 0 AND sum(new_subscriber) = 0
