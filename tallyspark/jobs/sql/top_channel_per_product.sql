-- For customers acquired before 2016-12-01: the channel bringing most new customers, per product.
WITH r AS (SELECT * FROM subscriber_months WHERE new_subscriber = 1 AND subscription_month < DATE '2016-12-01'
           AND channel IS NOT NULL),
lab_product AS (SELECT n AS product__n, s AS product FROM (SELECT lower(trim(product)) AS n, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS rn FROM r WHERE product IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
lab_channel AS (SELECT n AS channel__n, s AS channel FROM (SELECT lower(trim(channel)) AS n, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS rn FROM r WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT p.product, c.channel, count(DISTINCT r.customer_id) AS new_customers FROM r
      JOIN lab_product p ON p.product__n = lower(trim(r.product)) JOIN lab_channel c ON c.channel__n = lower(trim(r.channel))
      GROUP BY 1, 2)
SELECT product, channel, new_customers FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY new_customers DESC, channel) AS rn FROM g) WHERE rn = 1
