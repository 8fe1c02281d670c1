-- One row per order-user link whose order and user both exist.
WITH o AS (SELECT order_id, any_value(status) AS status, any_value(product_type) AS product_type, any_value(region_name) AS region_name, any_value(order_amount) AS order_amount, DATE '1899-12-30' + CAST(floor(any_value(order_date)) AS INTEGER) AS order_date, DATE '1899-12-30' + CAST(floor(any_value(delivery_date)) AS INTEGER) AS delivery_date FROM (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL) GROUP BY order_id HAVING count(*) = 1), u AS (SELECT user_id, any_value(source) AS source, DATE '1899-12-30' + CAST(floor(any_value(date_registered)) AS INTEGER) AS date_registered FROM (SELECT DISTINCT * FROM user_sheet WHERE user_id IS NOT NULL) GROUP BY user_id HAVING count(*) = 1), b AS (SELECT DISTINCT order_id, user_id FROM user_order_sheet)
SELECT b.order_id, b.user_id, o.status, o.order_amount, o.order_date, o.delivery_date, u.source,
       u.date_registered AS registration_date, CAST(o.order_date - u.date_registered AS INTEGER) AS days_to_order
FROM b JOIN o USING (order_id) JOIN u USING (user_id)
