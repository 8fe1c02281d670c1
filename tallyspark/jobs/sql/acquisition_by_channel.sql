-- New subscribers per month and channel (case-blind channel groups, most common spelling).
WITH r AS (SELECT * FROM subscriber_months WHERE new_subscriber = 1),
lab_channel AS (SELECT n AS channel__n, s AS channel FROM (SELECT lower(trim(channel)) AS n, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS rn FROM r WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT month_of, lower(trim(channel)) AS channel__n, count(DISTINCT customer_id) AS new_subscriptions FROM r GROUP BY 1, 2)
SELECT g.month_of, l.channel, g.new_subscriptions FROM g LEFT JOIN lab_channel l USING (channel__n)
