-- Paying cohort retention restricted to Buy Now rows (denominator filtered too).
WITH p AS (SELECT * FROM subscriber_months WHERE customer_id IN (SELECT customer_id FROM subscriber_months WHERE new_subscriber = 1) AND lower(trim(signup_type)) = 'buy now'),
c AS (SELECT subscription_month, count(DISTINCT customer_id) AS cohort_size FROM p GROUP BY 1),
k AS (SELECT CAST(range AS INTEGER) AS month_offset FROM range(1, 24)),
r AS (SELECT subscription_month, (year(month_of) - year(subscription_month)) * 12 + month(month_of) - month(subscription_month) AS month_offset, count(DISTINCT customer_id) AS retained
      FROM p WHERE open_subscriber = 1 OR revenue > 0 GROUP BY 1, 2)
SELECT c.subscription_month, k.month_offset, c.cohort_size, coalesce(r.retained, 0) AS retained,
       coalesce(r.retained, 0) / c.cohort_size AS retention
FROM c CROSS JOIN k LEFT JOIN r ON r.subscription_month = c.subscription_month AND r.month_offset = k.month_offset
