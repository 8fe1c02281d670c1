-- New subscribers per month, one column per signup type.
SELECT month_of,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'appstore' THEN customer_id END) AS appstore,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'buy now' THEN customer_id END) AS buy_now,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'retail' THEN customer_id END) AS retail,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'trial' THEN customer_id END) AS trial,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'wholesale' THEN customer_id END) AS wholesale
FROM subscriber_months WHERE new_subscriber = 1 GROUP BY month_of
