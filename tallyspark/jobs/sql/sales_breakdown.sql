WITH keyed AS (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL),
orders AS (
  SELECT order_id, lower(trim(status)) AS status, product_type, region_name, order_amount,
         DATE '1899-12-30' + CAST(floor(order_date) AS INT) AS order_date,
         DATE '1899-12-30' + CAST(floor(delivery_date) AS INT) AS delivery_date
  FROM keyed WHERE order_id IN (SELECT order_id FROM keyed GROUP BY order_id HAVING count(*) = 1)),
people AS (SELECT DISTINCT * FROM user_sheet WHERE user_id IS NOT NULL),
users AS (SELECT user_id, source FROM people WHERE user_id IN (SELECT user_id FROM people GROUP BY user_id HAVING count(*) = 1)),
sources AS (
  SELECT l.order_id, CASE WHEN count(DISTINCT coalesce(lower(trim(u.source)), chr(1))) = 1 THEN min(lower(trim(u.source))) END AS source
  FROM (SELECT DISTINCT order_id, user_id FROM user_order_sheet) l JOIN users u USING (user_id) GROUP BY l.order_id),
sales AS (
  SELECT lower(trim(o.product_type)) AS p, lower(trim(o.region_name)) AS r, s.source AS s, o.order_amount AS amount
  FROM orders o LEFT JOIN sources s USING (order_id) WHERE o.status IN ('order: delivered', 'order: shipping')),
cells AS (
  SELECT grouping(p) = 0 AS by_product, grouping(r) = 0 AS by_region, grouping(s) = 0 AS by_source, p, r, s,
         count(*) AS sales, CAST(coalesce(sum(amount), 0) AS BIGINT) AS sales_value
  FROM sales GROUP BY CUBE (p, r, s)),
spellings AS (
  SELECT 'p' AS kind, trim(product_type) AS label FROM orders UNION ALL SELECT 'r', trim(region_name) FROM orders
  UNION ALL SELECT 's', trim(source) FROM users),
labels AS (
  SELECT kind, lower(label) AS k, label FROM spellings WHERE label IS NOT NULL GROUP BY kind, label
  QUALIFY row_number() OVER (PARTITION BY kind, lower(label) ORDER BY count(*) DESC, label) = 1)
SELECT by_product, by_region, by_source, lp.label AS product_type, lr.label AS region_name, ls.label AS source, sales, sales_value,
       sales_value / nullif((SELECT sum(amount) FROM sales), 0) AS value_share
FROM cells
LEFT JOIN labels lp ON lp.kind = 'p' AND lp.k = p
LEFT JOIN labels lr ON lr.kind = 'r' AND lr.k = r
LEFT JOIN labels ls ON ls.kind = 's' AND ls.k = s
