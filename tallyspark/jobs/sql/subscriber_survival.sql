-- Product-limit estimate of the months until subscribers cancel, by starting product.
WITH f AS (SELECT customer_id, min(month_of) AS start FROM subscriber_months WHERE open_subscriber = 1 GROUP BY 1),
p AS (SELECT customer_id, min(lower(trim(product))) AS k FROM subscriber_months JOIN f USING (customer_id)
      WHERE open_subscriber = 1 AND month_of = start GROUP BY 1),
e AS (SELECT customer_id, min(CASE WHEN net_attrition = -1 AND month_of > start THEN month_of END) AS gone, max(month_of) AS latest, any_value(start) AS start
      FROM subscriber_months JOIN f USING (customer_id) GROUP BY 1),
d AS (SELECT k, gone IS NOT NULL AS gone, date_diff('month', start, coalesce(gone, latest)) AS n FROM e JOIN p USING (customer_id)),
m AS (SELECT k, unnest(range(max(n) + 1)) AS month_offset FROM d GROUP BY 1),
g AS (SELECT m.k, month_offset, count(*) AS at_risk, count(CASE WHEN gone AND n = month_offset THEN 1 END) AS cancelled
      FROM m JOIN d ON m.k = d.k AND d.n >= month_offset GROUP BY 1, 2),
s AS (SELECT lower(trim(product)) AS k, trim(product) AS product,
             row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS r
      FROM subscriber_months WHERE product IS NOT NULL GROUP BY 1, 2)
SELECT product, CAST(month_offset AS INTEGER) AS month_offset, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY g.k ORDER BY month_offset) AS survival FROM g JOIN s ON s.k = g.k AND s.r = 1
