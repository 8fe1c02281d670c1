-- Rows of the smallest customer id with that customer's total revenue.
SELECT s.*, sum(s.revenue) OVER () AS total_revenue FROM subscriber_months s
WHERE s.customer_id = (SELECT min(customer_id) FROM subscriber_months)
