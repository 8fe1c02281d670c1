WITH keyed AS (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL),
orders AS (
  SELECT order_id, lower(trim(status)) AS status, product_type, region_name, order_amount,
         DATE '1899-12-30' + CAST(floor(order_date) AS INT) AS order_date,
         DATE '1899-12-30' + CAST(floor(delivery_date) AS INT) AS delivery_date
  FROM keyed WHERE order_id IN (SELECT order_id FROM keyed GROUP BY order_id HAVING count(*) = 1)),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM orders),
regions AS (SELECT DISTINCT region_name FROM orders)
SELECT day, r.region_name, count(o.order_id) AS orders, CAST(coalesce(sum(o.order_amount), 0) AS BIGINT) AS order_value,
       CAST(day - min(o.order_date) AS INT) AS oldest_days
FROM days CROSS JOIN regions r
LEFT JOIN orders o ON o.region_name IS NOT DISTINCT FROM r.region_name AND o.order_date <= day
  AND (day < o.delivery_date OR o.delivery_date IS NULL AND o.status IN ('order: shipping', 'order: processing'))
GROUP BY day, r.region_name
