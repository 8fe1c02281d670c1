-- New subscribers per month by product taken.
SELECT month_of,
  count(DISTINCT CASE WHEN lower(trim(product)) = 'simple start' THEN customer_id END) AS simple_start,
  count(DISTINCT CASE WHEN lower(trim(product)) = 'essentials' THEN customer_id END) AS essentials,
  count(DISTINCT CASE WHEN lower(trim(product)) = 'plus' THEN customer_id END) AS plus
FROM subscriber_months WHERE new_subscriber = 1 GROUP BY month_of
