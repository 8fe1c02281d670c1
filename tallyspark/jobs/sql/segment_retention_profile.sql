-- Mean non-zero retention per signup type, product and offset within the Inside Sales channel.
WITH p AS (SELECT * FROM subscriber_months WHERE lower(trim(channel)) = 'inside sales'),
lab_product AS (SELECT n AS product__n, s AS product FROM (SELECT lower(trim(product)) AS n, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS rn FROM p WHERE product IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
lab_signup_type AS (SELECT n AS signup_type__n, s AS signup_type FROM (SELECT lower(trim(signup_type)) AS n, trim(signup_type) AS s, row_number() OVER (PARTITION BY lower(trim(signup_type)) ORDER BY count(*) DESC, trim(signup_type)) AS rn FROM p WHERE signup_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
lab_channel AS (SELECT n AS channel__n, s AS channel FROM (SELECT lower(trim(channel)) AS n, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS rn FROM p WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
seg AS (SELECT subscription_month, lower(trim(product)) AS product__n, lower(trim(signup_type)) AS signup_type__n,
               count(DISTINCT customer_id) AS size FROM p GROUP BY 1, 2, 3),
k AS (SELECT CAST(range AS INTEGER) AS month_offset FROM range(1, 24)),
ret AS (SELECT subscription_month, lower(trim(product)) AS product__n, lower(trim(signup_type)) AS signup_type__n,
               (year(month_of) - year(subscription_month)) * 12 + month(month_of) - month(subscription_month) AS month_offset, count(DISTINCT customer_id) AS retained
        FROM p WHERE open_subscriber = 1 OR revenue > 0 GROUP BY 1, 2, 3, 4),
r AS (SELECT seg.signup_type__n, seg.product__n, k.month_offset, coalesce(ret.retained, 0) / seg.size AS rr
      FROM seg CROSS JOIN k LEFT JOIN ret ON ret.subscription_month = seg.subscription_month
        AND ret.product__n = seg.product__n AND ret.signup_type__n = seg.signup_type__n AND ret.month_offset = k.month_offset),
g AS (SELECT signup_type__n, product__n, month_offset, avg(CASE WHEN rr > 0 THEN rr END) AS avg_retention FROM r GROUP BY 1, 2, 3)
SELECT s.signup_type, pr.product, (SELECT min(channel) FROM lab_channel) AS channel, g.month_offset, g.avg_retention
FROM g LEFT JOIN lab_signup_type s USING (signup_type__n) LEFT JOIN lab_product pr USING (product__n)
