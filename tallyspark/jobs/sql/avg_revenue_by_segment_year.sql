-- Average positive revenue per year, channel, signup type and product.
WITH r AS (SELECT * FROM subscriber_months WHERE revenue > 0),
lab_channel AS (SELECT n AS channel__n, s AS channel FROM (SELECT lower(trim(channel)) AS n, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS rn FROM r WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
lab_signup_type AS (SELECT n AS signup_type__n, s AS signup_type FROM (SELECT lower(trim(signup_type)) AS n, trim(signup_type) AS s, row_number() OVER (PARTITION BY lower(trim(signup_type)) ORDER BY count(*) DESC, trim(signup_type)) AS rn FROM r WHERE signup_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
lab_product AS (SELECT n AS product__n, s AS product FROM (SELECT lower(trim(product)) AS n, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS rn FROM r WHERE product IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT CAST(year(month_of) AS INTEGER) AS year, lower(trim(channel)) AS channel__n, lower(trim(signup_type)) AS signup_type__n,
             lower(trim(product)) AS product__n, avg(revenue) AS avg_revenue FROM r GROUP BY 1, 2, 3, 4)
SELECT g.year, c.channel, s.signup_type, p.product, g.avg_revenue FROM g LEFT JOIN lab_channel c USING (channel__n)
LEFT JOIN lab_signup_type s USING (signup_type__n) LEFT JOIN lab_product p USING (product__n)
