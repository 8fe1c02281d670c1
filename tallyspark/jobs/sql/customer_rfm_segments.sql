-- Recency, frequency and value scores of customers, by counting who is worse in each measure.
WITH d AS (SELECT DISTINCT * FROM customer_orders),
c AS (SELECT customer_id, CAST((SELECT max(order_ts) FROM d) AS DATE) - CAST(max(order_ts) AS DATE) AS recency_days,
             count(*) AS order_count, round(sum(value), 2) AS total_value FROM d GROUP BY 1),
s AS (SELECT *, CAST(1 + floor(5.0 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS recency_score,
             CAST(1 + floor(5.0 * (rank() OVER (ORDER BY order_count) - 1) / count(*) OVER ()) AS INTEGER) AS frequency_score,
             CAST(1 + floor(5.0 * (rank() OVER (ORDER BY total_value) - 1) / count(*) OVER ()) AS INTEGER) AS value_score FROM c)
SELECT *, concat(recency_score, frequency_score, value_score) AS segment FROM s
