-- Days between consecutive orders of each customer.
WITH o AS (SELECT DISTINCT * FROM customer_orders),
g AS (SELECT *, CASE WHEN order_ts IS NOT NULL THEN date_diff('day', CAST(lag(order_ts) OVER w AS DATE), CAST(order_ts AS DATE)) END AS gap
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts NULLS FIRST))
SELECT customer_id, max(gender) AS gender, count(*) AS order_count, CAST(min(gap) AS INTEGER) AS min_gap, median(gap) AS median_gap, avg(gap) AS mean_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, stddev_samp(gap) AS std_gap,
       CAST(date_diff('day', CAST(max(order_ts) AS DATE), (SELECT CAST(max(order_ts) AS DATE) FROM o)) AS INTEGER) AS days_since_last
FROM g GROUP BY customer_id
