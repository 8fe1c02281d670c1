-- Sales, returns and value by the source of the registered users.
WITH o AS (SELECT order_id, any_value(lower(trim(status))) AS status, any_value(order_amount) AS amount
           FROM (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL) GROUP BY 1 HAVING count(*) = 1),
u AS (SELECT user_id, any_value(source) AS source
      FROM (SELECT DISTINCT * FROM user_sheet WHERE user_id IS NOT NULL) GROUP BY 1 HAVING count(*) = 1),
l AS (SELECT user_id, status = 'order: returned' AS back, status IN ('order: delivered', 'order: shipping') AS sale, amount
      FROM (SELECT DISTINCT order_id, user_id FROM user_order_sheet) JOIN o USING (order_id)),
g AS (SELECT lower(trim(source)) AS k, count(DISTINCT u.user_id) AS registrations,
             count(DISTINCT CASE WHEN sale THEN u.user_id END) AS buyers, count(CASE WHEN sale THEN 1 END) AS sales,
             CAST(coalesce(sum(CASE WHEN sale THEN amount END), 0) AS BIGINT) AS sales_value, count(CASE WHEN back THEN 1 END) AS returns
      FROM u LEFT JOIN l USING (user_id) GROUP BY 1),
s AS (SELECT lower(trim(source)) AS k, trim(source) AS source,
             row_number() OVER (PARTITION BY lower(trim(source)) ORDER BY count(*) DESC, trim(source)) AS r
      FROM u WHERE source IS NOT NULL GROUP BY 1, 2)
SELECT s.source, registrations, buyers, sales, sales_value, returns / nullif(sales + returns, 0) AS returned_share,
       sales_value / registrations AS value_per_registration FROM g LEFT JOIN s ON s.k = g.k AND s.r = 1
