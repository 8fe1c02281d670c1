-- Distinct customer orders with a timestamp, a value and gender 0 or 1.
SELECT DISTINCT customer_id, gender, CAST(order_ts AS TIMESTAMP) AS order_ts, value FROM customer_orders
WHERE order_ts IS NOT NULL AND value IS NOT NULL AND gender IN (0, 1)
