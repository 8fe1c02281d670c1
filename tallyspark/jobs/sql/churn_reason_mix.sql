-- Churned subscriber-months by product and channel of the month before, beside open ones by their own.
WITH m AS (SELECT customer_id, month_of, min(lower(trim(product))) AS p, min(lower(trim(channel))) AS c,
                  bool_or(net_attrition = -1) AS churned, bool_or(open_subscriber = 1) AS open
           FROM subscriber_months GROUP BY 1, 2),
k AS (SELECT b.p, b.c, 1 AS churned, 0 AS open FROM m a LEFT JOIN m b
        ON b.customer_id = a.customer_id AND b.month_of = a.month_of - INTERVAL 1 MONTH WHERE a.churned
      UNION ALL SELECT p, c, 0, 1 FROM m WHERE open),
g AS (SELECT p, c, sum(churned) AS churned, sum(open) AS open FROM k GROUP BY 1, 2),
sp AS (SELECT lower(trim(product)) AS k, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS r
       FROM subscriber_months WHERE product IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT lower(trim(channel)) AS k, trim(channel) AS s, row_number() OVER (PARTITION BY lower(trim(channel)) ORDER BY count(*) DESC, trim(channel)) AS r
       FROM subscriber_months WHERE channel IS NOT NULL GROUP BY 1, 2)
SELECT sp.s AS product, sc.s AS channel, CAST(g.churned AS BIGINT) AS churned, g.churned / nullif((SELECT sum(churned) FROM g), 0) AS churned_share,
       CAST(g.open AS BIGINT) AS open_months, g.open / nullif((SELECT sum(open) FROM g), 0) AS open_share
FROM g LEFT JOIN sp ON sp.k = g.p AND sp.r = 1 LEFT JOIN sc ON sc.k = g.c AND sc.r = 1
