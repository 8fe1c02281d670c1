-- New Plus subscribers per channel.
WITH r AS (SELECT * FROM subscriber_months WHERE new_subscriber = 1 AND lower(trim(product)) = 'plus'),
lab_channel AS (SELECT n AS channel__n, s AS channel FROM (SELECT lower(trim(channel)) AS n, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS rn FROM r WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT lower(trim(channel)) AS channel__n, count(DISTINCT customer_id) AS new_customers FROM r GROUP BY 1)
SELECT l.channel, 'Plus' AS product, g.new_customers FROM g LEFT JOIN lab_channel l USING (channel__n)
