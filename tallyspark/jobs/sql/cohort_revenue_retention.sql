-- Revenue per signup cohort and months since signup, as a share of the first month's.
WITH r AS (SELECT subscription_month AS m, (year(month_of) - year(subscription_month)) * 12 + month(month_of) - month(subscription_month) AS k, sum(revenue) AS revenue
           FROM subscriber_months GROUP BY 1, 2),
g AS (SELECT DISTINCT r.m, CAST(o.range AS INTEGER) AS k FROM r CROSS JOIN range(0, 24) o
      WHERE r.m + to_months(CAST(o.range AS INTEGER)) <= (SELECT max(month_of) FROM subscriber_months))
SELECT g.m AS subscription_month, g.k AS month_offset, coalesce(r.revenue, 0) AS revenue, coalesce(r.revenue, 0) / nullif(f.revenue, 0) AS revenue_retention
FROM g LEFT JOIN r ON r.m = g.m AND r.k = g.k LEFT JOIN r f ON f.m = g.m AND f.k = 0
