-- Ever-customers and churners per product.
WITH r AS (SELECT * FROM subscriber_months),
lab_product AS (SELECT n AS product__n, s AS product FROM (SELECT lower(trim(product)) AS n, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS rn FROM r WHERE product IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT lower(trim(product)) AS product__n,
  count(DISTINCT CASE WHEN open_subscriber = 1 OR revenue > 0 OR new_subscriber = 1 THEN customer_id END) AS total_customers,
  count(DISTINCT CASE WHEN net_attrition = -1 THEN customer_id END) AS attrited FROM r GROUP BY 1)
SELECT l.product, g.total_customers, g.attrited FROM g LEFT JOIN lab_product l USING (product__n)
