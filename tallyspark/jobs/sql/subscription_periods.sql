WITH open_months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', month_of) AS DATE) AS m FROM subscriber_months WHERE open_subscriber = 1),
starts AS (
  SELECT * FROM open_months o WHERE NOT EXISTS (
    SELECT 1 FROM open_months b WHERE b.customer_id IS NOT DISTINCT FROM o.customer_id AND b.m = o.m - INTERVAL 1 MONTH)),
ends AS (
  SELECT * FROM open_months o WHERE NOT EXISTS (
    SELECT 1 FROM open_months b WHERE b.customer_id IS NOT DISTINCT FROM o.customer_id AND b.m = o.m + INTERVAL 1 MONTH)),
periods AS (
  SELECT s.customer_id, s.m AS start_month, min(e.m) AS end_month
  FROM starts s JOIN ends e ON e.customer_id IS NOT DISTINCT FROM s.customer_id AND e.m >= s.m GROUP BY s.customer_id, s.m)
SELECT customer_id, CAST(row_number() OVER own AS INT) AS period, start_month, end_month,
       CAST(date_diff('month', start_month, end_month) + 1 AS INT) AS months,
       CAST(date_diff('month', lag(end_month) OVER own, start_month) - 1 AS INT) AS gap_months,
       coalesce((SELECT sum(revenue) FROM subscriber_months r WHERE r.customer_id IS NOT DISTINCT FROM p.customer_id
                 AND date_trunc('month', r.month_of) BETWEEN start_month AND end_month), 0) AS revenue,
       (SELECT min(product) FROM subscriber_months r WHERE r.customer_id IS NOT DISTINCT FROM p.customer_id
        AND open_subscriber = 1 AND date_trunc('month', r.month_of) = start_month) AS start_product,
       CASE WHEN end_month = (SELECT date_trunc('month', max(month_of)) FROM subscriber_months) THEN 'running'
            WHEN EXISTS (SELECT 1 FROM subscriber_months r WHERE r.customer_id IS NOT DISTINCT FROM p.customer_id
                         AND net_attrition = -1 AND date_trunc('month', r.month_of) = end_month + INTERVAL 1 MONTH) THEN 'cancelled'
            ELSE 'unexplained' END AS ended
FROM periods p WINDOW own AS (PARTITION BY customer_id ORDER BY start_month)
