-- Customers, rows, distinct rows and time span of the order table.
WITH d AS (SELECT DISTINCT customer_id, gender, CAST(order_ts AS TIMESTAMP) AS order_ts, value FROM customer_orders)
SELECT (SELECT count(DISTINCT customer_id) FROM customer_orders) AS customers, (SELECT count(*) FROM customer_orders) AS rows,
  (SELECT count(*) FROM d) AS distinct_orders, (SELECT min(order_ts) FROM d) AS first_order_ts, (SELECT max(order_ts) FROM d) AS last_order_ts
