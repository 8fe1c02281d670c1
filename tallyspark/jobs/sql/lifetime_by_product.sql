-- Lifetime in months (boundary count) from subscription to last cancellation, by product.
WITH q AS (SELECT customer_id FROM subscriber_months GROUP BY customer_id
           HAVING sum(net_attrition) = -1 AND sum(open_subscriber) > 0),
p AS (SELECT s.customer_id, s.product, min(s.subscription_month) AS st,
             max(CASE WHEN s.net_attrition = -1 THEN s.month_of END) AS la
      FROM subscriber_months s WHERE s.customer_id IN (SELECT customer_id FROM q) GROUP BY 1, 2),
m AS (SELECT product, (year(la) - year(st)) * 12 + month(la) - month(st) AS months FROM p WHERE la IS NOT NULL)
SELECT product, avg(months) AS avg_months_life, CAST(min(months) AS INTEGER) AS min_months_life,
       CAST(max(months) AS INTEGER) AS max_months_life FROM m GROUP BY product
