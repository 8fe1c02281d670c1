-- One row per customer: largest gender, latest order time, distinct orders.
WITH d AS (SELECT DISTINCT customer_id, gender, CAST(order_ts AS TIMESTAMP) AS order_ts, value FROM customer_orders)
SELECT customer_id, max(gender) AS gender, max(order_ts) AS most_recent_order_ts, count(order_ts) AS order_count FROM d GROUP BY 1
