-- Registration-month conversion counting only non-returned orders within 30 days of registration.
WITH o AS (SELECT order_id, any_value(status) AS status, any_value(product_type) AS product_type, any_value(region_name) AS region_name, any_value(order_amount) AS order_amount, DATE '1899-12-30' + CAST(floor(any_value(order_date)) AS INTEGER) AS order_date, DATE '1899-12-30' + CAST(floor(any_value(delivery_date)) AS INTEGER) AS delivery_date FROM (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL) GROUP BY order_id HAVING count(*) = 1), u AS (SELECT user_id, any_value(source) AS source, DATE '1899-12-30' + CAST(floor(any_value(date_registered)) AS INTEGER) AS date_registered FROM (SELECT DISTINCT * FROM user_sheet WHERE user_id IS NOT NULL) GROUP BY user_id HAVING count(*) = 1), b AS (SELECT DISTINCT order_id, user_id FROM user_order_sheet),
q AS (SELECT b.order_id, b.user_id, u.date_registered FROM b JOIN o USING (order_id) JOIN u USING (user_id)
      WHERE lower(trim(o.status)) <> 'order: returned' AND o.order_date BETWEEN u.date_registered AND u.date_registered + 30),
reg AS (SELECT CAST(date_trunc('month', date_registered) AS DATE) AS yearmonth, count(*) AS registrations FROM u GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', date_registered) AS DATE) AS yearmonth, count(*) AS pairs, count(DISTINCT user_id) AS users FROM q GROUP BY 1)
SELECT c.yearmonth, reg.registrations, 100.0 * c.pairs / reg.registrations AS conversion_rate,
       100.0 * c.users / reg.registrations AS user_conversion_rate FROM c JOIN reg USING (yearmonth)
