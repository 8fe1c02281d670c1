-- Open flag set where revenue was collected and no cancel or resubscribe happened.
SELECT customer_id, subscription_month, month_of, new_subscriber,
  CASE WHEN revenue > 0 AND net_attrition = 0 THEN 1 ELSE open_subscriber END AS open_subscriber,
  net_attrition, revenue, product, signup_type, channel FROM subscriber_months
