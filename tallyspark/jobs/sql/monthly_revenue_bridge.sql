-- Revenue changes of every customer between neighbouring months, from the full grid of customers and months.
WITH m AS (SELECT month_of, lag(month_of) OVER (ORDER BY month_of) AS prev FROM (SELECT DISTINCT month_of FROM subscriber_months)),
r AS (SELECT customer_id, month_of, sum(revenue) AS r FROM subscriber_months GROUP BY 1, 2),
g AS (SELECT m.month_of, coalesce(r.r, 0) AS r, coalesce(lag(r.r) OVER w, 0) AS was,
             coalesce(bool_or(r.r <> 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS known
      FROM m CROSS JOIN (SELECT DISTINCT customer_id FROM r) c LEFT JOIN r ON r.month_of = m.month_of AND r.customer_id = c.customer_id
      WINDOW w AS (PARTITION BY c.customer_id ORDER BY m.month_of))
SELECT month_of, sum(was) AS opening, sum(CASE WHEN r <> 0 AND NOT known THEN r ELSE 0 END) AS new_revenue,
       sum(CASE WHEN r <> 0 AND was = 0 AND known THEN r ELSE 0 END) AS returned_revenue,
       sum(CASE WHEN r <> 0 AND was <> 0 AND r > was THEN r - was ELSE 0 END) AS expansion,
       sum(CASE WHEN r <> 0 AND was <> 0 AND r < was THEN r - was ELSE 0 END) AS contraction,
       sum(CASE WHEN r = 0 THEN -was ELSE 0 END) AS lost_revenue, sum(r) AS closing FROM g GROUP BY 1
