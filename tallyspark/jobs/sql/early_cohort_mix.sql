-- New subscribers acquired before 2016-12-01 by product and signup type.
WITH r AS (SELECT * FROM subscriber_months WHERE new_subscriber = 1 AND subscription_month < DATE '2016-12-01'),
lab_product AS (SELECT n AS product__n, s AS product FROM (SELECT lower(trim(product)) AS n, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS rn FROM r WHERE product IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
lab_signup_type AS (SELECT n AS signup_type__n, s AS signup_type FROM (SELECT lower(trim(signup_type)) AS n, trim(signup_type) AS s, row_number() OVER (PARTITION BY lower(trim(signup_type)) ORDER BY count(*) DESC, trim(signup_type)) AS rn FROM r WHERE signup_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT lower(trim(product)) AS product__n, lower(trim(signup_type)) AS signup_type__n,
             count(DISTINCT customer_id) AS new_customers FROM r GROUP BY 1, 2)
SELECT p.product, s.signup_type, g.new_customers FROM g
LEFT JOIN lab_product p USING (product__n) LEFT JOIN lab_signup_type s USING (signup_type__n)
