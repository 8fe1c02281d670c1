-- Product mix of new wholesale subscribers per month and the percentage taking Plus.
WITH m AS (
  SELECT month_of,
    count(DISTINCT CASE WHEN lower(trim(product)) = 'simple start' THEN customer_id END) AS simple_start,
    count(DISTINCT CASE WHEN lower(trim(product)) = 'essentials' THEN customer_id END) AS essentials,
    count(DISTINCT CASE WHEN lower(trim(product)) = 'plus' THEN customer_id END) AS plus
  FROM subscriber_months WHERE new_subscriber = 1 AND lower(trim(signup_type)) = 'wholesale' GROUP BY month_of)
SELECT *, 100.0 * plus / nullif(simple_start + essentials + plus, 0) AS pct_plus FROM m
