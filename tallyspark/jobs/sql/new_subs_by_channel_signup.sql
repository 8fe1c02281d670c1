-- New subscribers per channel and signup type.
WITH r AS (SELECT * FROM subscriber_months WHERE new_subscriber = 1),
lab_channel AS (SELECT n AS channel__n, s AS channel FROM (SELECT lower(trim(channel)) AS n, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS rn FROM r WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
lab_signup_type AS (SELECT n AS signup_type__n, s AS signup_type FROM (SELECT lower(trim(signup_type)) AS n, trim(signup_type) AS s, row_number() OVER (PARTITION BY lower(trim(signup_type)) ORDER BY count(*) DESC, trim(signup_type)) AS rn FROM r WHERE signup_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT lower(trim(channel)) AS channel__n, lower(trim(signup_type)) AS signup_type__n,
             count(DISTINCT customer_id) AS new_customers FROM r GROUP BY 1, 2)
SELECT c.channel, s.signup_type, g.new_customers FROM g
LEFT JOIN lab_channel c USING (channel__n) LEFT JOIN lab_signup_type s USING (signup_type__n)
