-- Zero revenue on open months of never-billed customers filled with the month x product mean.
WITH t AS (SELECT customer_id FROM subscriber_months GROUP BY 1 HAVING sum(revenue) = 0 AND sum(open_subscriber) > 0),
a AS (SELECT month_of, product, avg(revenue) AS av FROM subscriber_months WHERE revenue > 0 GROUP BY 1, 2)
SELECT s.customer_id, s.subscription_month, s.month_of, s.new_subscriber, s.open_subscriber, s.net_attrition,
  CASE WHEN s.customer_id IN (SELECT customer_id FROM t) AND s.revenue = 0 AND s.open_subscriber = 1 AND a.av IS NOT NULL
       THEN a.av ELSE s.revenue END AS revenue, s.product, s.signup_type, s.channel
FROM subscriber_months s LEFT JOIN a ON a.month_of = s.month_of AND a.product = s.product
