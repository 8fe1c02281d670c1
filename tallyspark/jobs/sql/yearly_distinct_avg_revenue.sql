-- Mean of distinct positive revenue values per year and product.
WITH r AS (SELECT * FROM subscriber_months WHERE revenue > 0),
lab_product AS (SELECT n AS product__n, s AS product FROM (SELECT lower(trim(product)) AS n, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS rn FROM r WHERE product IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT CAST(year(month_of) AS INTEGER) AS year, lower(trim(product)) AS product__n, avg(DISTINCT revenue) AS avg_distinct_revenue
      FROM r GROUP BY 1, 2)
SELECT g.year, l.product, g.avg_distinct_revenue FROM g LEFT JOIN lab_product l USING (product__n)
