-- Orders accepted under the declared key: null keys and keys on differing rows rejected.
WITH o AS (SELECT order_id, any_value(status) AS status, any_value(product_type) AS product_type, any_value(region_name) AS region_name, any_value(order_amount) AS order_amount, DATE '1899-12-30' + CAST(floor(any_value(order_date)) AS INTEGER) AS order_date, DATE '1899-12-30' + CAST(floor(any_value(delivery_date)) AS INTEGER) AS delivery_date FROM (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL) GROUP BY order_id HAVING count(*) = 1)
SELECT * FROM o
