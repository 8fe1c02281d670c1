-- Imputation, open flag, new flag and churn-spell zeroing, in that order.
WITH t AS (SELECT customer_id FROM subscriber_months GROUP BY 1 HAVING sum(revenue) = 0 AND sum(open_subscriber) > 0),
a AS (SELECT month_of, product, avg(revenue) AS av FROM subscriber_months WHERE revenue > 0 GROUP BY 1, 2),
s1 AS (SELECT s.customer_id, s.subscription_month, s.month_of, s.new_subscriber, s.open_subscriber, s.net_attrition,
  CASE WHEN s.customer_id IN (SELECT customer_id FROM t) AND s.revenue = 0 AND s.open_subscriber = 1 AND a.av IS NOT NULL
       THEN a.av ELSE s.revenue END AS revenue, s.product, s.signup_type, s.channel
  FROM subscriber_months s LEFT JOIN a ON a.month_of = s.month_of AND a.product = s.product),
s3 AS (SELECT customer_id, subscription_month, month_of,
  CASE WHEN month_of = subscription_month THEN 1 ELSE new_subscriber END AS new_subscriber,
  CASE WHEN revenue > 0 AND net_attrition = 0 THEN 1 ELSE open_subscriber END AS open_subscriber,
  net_attrition, revenue, product, signup_type, channel FROM s1)
SELECT s.customer_id, s.subscription_month, s.month_of, s.new_subscriber, s.open_subscriber, s.net_attrition,
  CASE WHEN EXISTS (SELECT 1 FROM subscriber_months x WHERE x.customer_id = s.customer_id AND x.net_attrition = -1
         AND x.month_of < s.month_of AND NOT EXISTS (SELECT 1 FROM subscriber_months y WHERE y.customer_id = s.customer_id
         AND y.net_attrition = 1 AND y.month_of > x.month_of AND y.month_of <= s.month_of))
       THEN 0.0 ELSE s.revenue END AS revenue, s.product, s.signup_type, s.channel
FROM s3 s
