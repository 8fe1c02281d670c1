-- Two-sample KS distance of order value between genders over all observed values.
WITH d AS (SELECT DISTINCT customer_id, gender, CAST(order_ts AS TIMESTAMP) AS order_ts, value FROM customer_orders),
v AS (SELECT gender, value FROM d WHERE value IS NOT NULL AND gender IN (0, 1)),
n AS (SELECT count(CASE WHEN gender = 0 THEN 1 END) AS n0, count(CASE WHEN gender = 1 THEN 1 END) AS n1 FROM v),
c AS (SELECT value, count(CASE WHEN gender = 0 THEN 1 END) AS a0, count(CASE WHEN gender = 1 THEN 1 END) AS a1 FROM v GROUP BY 1),
f AS (SELECT sum(a0) OVER (ORDER BY value) AS c0, sum(a1) OVER (ORDER BY value) AS c1 FROM c),
r AS (SELECT n.n0, n.n1, max(abs(f.c0 / n.n0 - f.c1 / n.n1)) AS d FROM f, n GROUP BY n.n0, n.n1),
t AS (SELECT *, sqrt(n0 * n1 / (n0 + n1)) * d AS t FROM r),
q AS (SELECT t.*, CASE WHEN t <= 0 THEN 1.0
        WHEN t < 1 THEN 1 - sqrt(2 * pi()) / t * (SELECT sum(exp(-((2 * k - 1) ** 2) * pi() ** 2 / (8 * t * t))) FROM range(1, 51) AS s(k))
        ELSE 2 * (SELECT sum((-1.0) ** (k - 1) * exp(-2 * k * k * t * t)) FROM range(1, 101) AS s(k)) END AS qv FROM t)
SELECT n0, n1, d, least(greatest(qv, 0.0), 1.0) AS p_value FROM q
