-- Monthly subscriber KPIs.
WITH b AS (SELECT month_of,
  count(DISTINCT customer_id) AS available,
  count(DISTINCT CASE WHEN new_subscriber = 0 AND subscription_month > month_of THEN customer_id END) AS trial,
  sum(new_subscriber) AS new_subscribers,
  sum(open_subscriber) - sum(new_subscriber) + count(DISTINCT CASE WHEN net_attrition = -1 THEN customer_id END) AS repeat_customers,
  count(DISTINCT CASE WHEN net_attrition = 1 THEN customer_id END) AS resubscribed,
  count(DISTINCT CASE WHEN revenue > 0 OR open_subscriber = 1 THEN customer_id END) AS paying,
  sum(open_subscriber) AS active,
  count(DISTINCT CASE WHEN new_subscriber = 1 AND net_attrition = -1 THEN customer_id END) AS new_churned,
  count(DISTINCT CASE WHEN net_attrition = -1 THEN customer_id END) AS churned,
  sum(revenue) AS total_revenue,
  sum(CASE WHEN new_subscriber = 1 THEN revenue END) AS new_revenue,
  sum(CASE WHEN new_subscriber = 0 THEN revenue END) AS repeat_revenue
  FROM subscriber_months GROUP BY month_of)
SELECT month_of, available, trial, CAST(new_subscribers AS BIGINT) AS new_subscribers,
  CAST(repeat_customers AS BIGINT) AS repeat_customers, resubscribed, paying, CAST(active AS BIGINT) AS active,
  new_churned, churned, total_revenue, new_revenue, repeat_revenue,
  total_revenue / nullif(paying, 0) AS arpc, new_revenue / nullif(new_subscribers, 0) AS arpc_new,
  repeat_revenue / nullif(repeat_customers, 0) AS arpc_repeat
FROM b
