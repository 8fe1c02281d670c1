-- Revenue zeroed inside churn spells (literal existence form).
SELECT s.customer_id, s.subscription_month, s.month_of, s.new_subscriber, s.open_subscriber, s.net_attrition,
  CASE WHEN EXISTS (SELECT 1 FROM subscriber_months x WHERE x.customer_id = s.customer_id AND x.net_attrition = -1
         AND x.month_of < s.month_of AND NOT EXISTS (SELECT 1 FROM subscriber_months y WHERE y.customer_id = s.customer_id
         AND y.net_attrition = 1 AND y.month_of > x.month_of AND y.month_of <= s.month_of))
       THEN 0.0 ELSE s.revenue END AS revenue, s.product, s.signup_type, s.channel
FROM subscriber_months s
