-- Orders per Monday-to-Sunday week labelled by the preceding Sunday, empty weeks as zero.
WITH d AS (SELECT DISTINCT customer_id, gender, CAST(order_ts AS TIMESTAMP) AS order_ts, value FROM customer_orders),
w AS (SELECT CAST(date_trunc('week', CAST(order_ts AS DATE)) AS DATE) - 1 AS plot_date FROM d WHERE order_ts IS NOT NULL),
c AS (SELECT plot_date, count(*) AS num_orders FROM w GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(plot_date), max(plot_date), INTERVAL 7 DAY)) AS DATE) AS plot_date FROM c)
SELECT s.plot_date, coalesce(c.num_orders, 0) AS num_orders FROM s LEFT JOIN c USING (plot_date)
