-- Delivered and shipping orders per calendar month: count and value.
WITH o AS (SELECT order_id, any_value(status) AS status, any_value(product_type) AS product_type, any_value(region_name) AS region_name, any_value(order_amount) AS order_amount, DATE '1899-12-30' + CAST(floor(any_value(order_date)) AS INTEGER) AS order_date, DATE '1899-12-30' + CAST(floor(any_value(delivery_date)) AS INTEGER) AS delivery_date FROM (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL) GROUP BY order_id HAVING count(*) = 1)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS yearmonth, count(*) AS total_volume, CAST(sum(order_amount) AS BIGINT) AS total_value
FROM o WHERE lower(trim(status)) IN ('order: delivered', 'order: shipping') GROUP BY 1
