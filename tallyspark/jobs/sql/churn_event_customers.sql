-- Customer of every cancellation row.
SELECT customer_id FROM subscriber_months WHERE net_attrition = -1
