-- Revenue and distinct customers per flag combination.
SELECT new_subscriber, open_subscriber, net_attrition, sum(revenue) AS total_revenue, count(DISTINCT customer_id) AS customers
FROM subscriber_months GROUP BY 1, 2, 3
