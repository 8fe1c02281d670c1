-- Counts of broken links between orders, users and the bridge.
WITH o AS (SELECT order_id, any_value(status) AS status, any_value(product_type) AS product_type, any_value(region_name) AS region_name, any_value(order_amount) AS order_amount, DATE '1899-12-30' + CAST(floor(any_value(order_date)) AS INTEGER) AS order_date, DATE '1899-12-30' + CAST(floor(any_value(delivery_date)) AS INTEGER) AS delivery_date FROM (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL) GROUP BY order_id HAVING count(*) = 1), u AS (SELECT user_id, any_value(source) AS source, DATE '1899-12-30' + CAST(floor(any_value(date_registered)) AS INTEGER) AS date_registered FROM (SELECT DISTINCT * FROM user_sheet WHERE user_id IS NOT NULL) GROUP BY user_id HAVING count(*) = 1), b AS (SELECT DISTINCT order_id, user_id FROM user_order_sheet)
SELECT 'repeated_link_rows' AS check_name, (SELECT count(*) FROM user_order_sheet) - (SELECT count(*) FROM b) AS count
UNION ALL SELECT 'link_unknown_order', (SELECT count(*) FROM b WHERE order_id NOT IN (SELECT order_id FROM o) OR order_id IS NULL)
UNION ALL SELECT 'link_unknown_user', (SELECT count(*) FROM b WHERE user_id NOT IN (SELECT user_id FROM u) OR user_id IS NULL)
UNION ALL SELECT 'order_without_link', (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM b WHERE order_id IS NOT NULL))
UNION ALL SELECT 'order_many_users', (SELECT count(*) FROM (SELECT order_id FROM b WHERE order_id IN (SELECT order_id FROM o) GROUP BY 1 HAVING count(DISTINCT user_id) >= 2))
