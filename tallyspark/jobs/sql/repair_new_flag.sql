-- New flag set on the subscription month row.
SELECT customer_id, subscription_month, month_of,
  CASE WHEN month_of = subscription_month THEN 1 ELSE new_subscriber END AS new_subscriber,
  open_subscriber, net_attrition, revenue, product, signup_type, channel FROM subscriber_months
