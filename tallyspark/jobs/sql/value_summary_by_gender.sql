-- Describe order value per gender (sample std, linear quartiles).
WITH d AS (SELECT DISTINCT customer_id, gender, CAST(order_ts AS TIMESTAMP) AS order_ts, value FROM customer_orders)
SELECT gender, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM d WHERE value IS NOT NULL GROUP BY gender
