-- Mann-Whitney U of order value between genders with average ranks.
WITH d AS (SELECT DISTINCT customer_id, gender, CAST(order_ts AS TIMESTAMP) AS order_ts, value FROM customer_orders), v AS (SELECT gender, value FROM d WHERE value IS NOT NULL AND gender IN (0, 1)),
r AS (SELECT gender, value, (rank() OVER (ORDER BY value) + count(*) OVER (PARTITION BY value) - 1 + rank() OVER (ORDER BY value)) / 2.0 AS rk FROM v),
s AS (SELECT count(CASE WHEN gender = 0 THEN 1 END) * 1.0 AS n0, count(CASE WHEN gender = 1 THEN 1 END) * 1.0 AS n1,
             sum(CASE WHEN gender = 0 THEN rk END) AS r0 FROM r),
ties AS (SELECT sum(c * c * c - c) AS tt FROM (SELECT count(*) * 1.0 AS c FROM v GROUP BY value)),
z AS (SELECT s.*, r0 - n0 * (n0 + 1) / 2 AS u0,
        (abs(r0 - n0 * (n0 + 1) / 2 - n0 * n1 / 2) - 0.5)
        / sqrt(n0 * n1 / 12 * ((n0 + n1 + 1) - (SELECT tt FROM ties) / ((n0 + n1) * (n0 + n1 - 1)))) AS z FROM s),
-- erfc(z / sqrt 2) through the Numerical Recipes Chebyshev fit (fractional error < 1.2e-7)
e AS (SELECT z.*, abs(z / sqrt(2)) AS x, 1 / (1 + 0.5 * abs(z / sqrt(2))) AS t FROM z),
p AS (SELECT e.*, t * exp(-x * x - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (-0.18628806
        + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (-0.82215223 + t * 0.17087277))))))))) AS ec FROM e),
pp AS (SELECT p.*, least(CASE WHEN z >= 0 THEN ec ELSE 2 - ec END, 1.0) AS p2 FROM p)
SELECT CAST(n0 AS BIGINT) AS n0, CAST(n1 AS BIGINT) AS n1, u0, n0 * n1 - u0 AS u1, least(u0, n0 * n1 - u0) AS u_min, z,
       p2 AS p_two_sided, p2 / 2 AS p_one_sided FROM pp
