-- Monthly users and revenue per product among active rows.
WITH a AS (SELECT month_of, lower(trim(product)) AS p, customer_id, revenue FROM subscriber_months
           WHERE open_subscriber = 1 OR revenue > 0 OR net_attrition <> 0)
SELECT month_of,
  count(DISTINCT CASE WHEN p = 'simple start' THEN customer_id END) AS simple_start_users,
  count(DISTINCT CASE WHEN p = 'essentials' THEN customer_id END) AS essentials_users,
  count(DISTINCT CASE WHEN p = 'plus' THEN customer_id END) AS plus_users,
  coalesce(sum(CASE WHEN p = 'simple start' THEN revenue END), 0) AS simple_start_revenue,
  coalesce(sum(CASE WHEN p = 'essentials' THEN revenue END), 0) AS essentials_revenue,
  coalesce(sum(CASE WHEN p = 'plus' THEN revenue END), 0) AS plus_revenue
FROM a GROUP BY month_of
