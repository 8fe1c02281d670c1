-- Average revenue per cohort and average open-row revenue at each offset up to 23.
WITH c AS (SELECT subscription_month, avg(revenue) AS avg_revenue FROM subscriber_months GROUP BY 1),
k AS (SELECT CAST(range AS INTEGER) AS month_offset FROM range(1, 24)),
r AS (SELECT subscription_month, (year(month_of) - year(subscription_month)) * 12 + month(month_of) - month(subscription_month) AS month_offset, avg(revenue) AS avg_open_revenue
      FROM subscriber_months WHERE open_subscriber = 1 GROUP BY 1, 2)
SELECT c.subscription_month, c.avg_revenue, k.month_offset, r.avg_open_revenue
FROM c CROSS JOIN k LEFT JOIN r ON r.subscription_month = c.subscription_month AND r.month_offset = k.month_offset
