-- Distinct open subscribers per month.
SELECT month_of, count(DISTINCT customer_id) AS open_customers FROM subscriber_months WHERE open_subscriber = 1 GROUP BY 1
