-- New subscribers per channel, one column per signup type.
WITH r AS (SELECT * FROM subscriber_months WHERE new_subscriber = 1),
lab_channel AS (SELECT n AS channel__n, s AS channel FROM (SELECT lower(trim(channel)) AS n, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS rn FROM r WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT lower(trim(channel)) AS channel__n,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'appstore' THEN customer_id END) AS appstore,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'buy now' THEN customer_id END) AS buy_now,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'retail' THEN customer_id END) AS retail,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'trial' THEN customer_id END) AS trial,
  count(DISTINCT CASE WHEN lower(trim(signup_type)) = 'wholesale' THEN customer_id END) AS wholesale
  FROM r GROUP BY 1)
SELECT l.channel, g.appstore, g.buy_now, g.retail, g.trial, g.wholesale FROM g LEFT JOIN lab_channel l USING (channel__n)
