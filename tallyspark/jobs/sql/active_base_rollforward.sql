-- Active base roll-forward with implied churn and ARPU.
WITH b AS (SELECT month_of,
  count(DISTINCT customer_id) AS available,
  count(DISTINCT CASE WHEN new_subscriber = 0 AND subscription_month > month_of THEN customer_id END) AS trial,
  sum(new_subscriber) AS new_subscribers, sum(open_subscriber) AS opens,
  count(DISTINCT CASE WHEN net_attrition = 1 THEN customer_id END) AS resubscribed,
  count(DISTINCT CASE WHEN net_attrition = -1 THEN customer_id END) AS churned,
  count(DISTINCT CASE WHEN new_subscriber = 1 AND net_attrition = -1 THEN customer_id END) AS new_churned,
  sum(revenue) AS total_revenue, sum(CASE WHEN new_subscriber = 1 THEN revenue END) AS new_revenue,
  sum(CASE WHEN new_subscriber = 0 AND open_subscriber = 1 THEN revenue END) AS repeat_revenue
  FROM subscriber_months GROUP BY month_of),
c AS (SELECT *, coalesce(lag(opens) OVER (ORDER BY month_of), 0) AS carried FROM b)
SELECT month_of, available, trial, CAST(new_subscribers AS BIGINT) AS new_subscribers, CAST(carried AS BIGINT) AS carried,
  CAST(new_subscribers + carried AS BIGINT) AS active, resubscribed, churned, new_churned,
  churned - new_churned AS repeat_churned,
  CAST(available - (new_subscribers + carried + resubscribed) - trial AS BIGINT) AS implied_churn,
  total_revenue, new_revenue, repeat_revenue,
  total_revenue / nullif(new_subscribers + carried + resubscribed, 0) AS arpu,
  new_revenue / nullif(new_subscribers, 0) AS arpu_new, repeat_revenue / nullif(carried, 0) AS arpu_repeat
FROM c
