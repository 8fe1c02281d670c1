-- Moves from the acquisition product into other products (literal self-join form).
WITH acq AS (
  SELECT customer_id, month_of AS acq_month, product AS start_product FROM (
    SELECT customer_id, month_of, product,
           row_number() OVER (PARTITION BY customer_id ORDER BY month_of, lower(trim(product)), product) AS rn
    FROM subscriber_months WHERE new_subscriber = 1) WHERE rn = 1),
mv AS (SELECT DISTINCT a.customer_id, lower(trim(a.start_product)) AS product__n, lower(trim(s.product)) AS p
       FROM acq a JOIN subscriber_months s ON s.customer_id = a.customer_id AND s.month_of > a.acq_month
       AND lower(trim(s.product)) <> lower(trim(a.start_product))),
acq_p AS (SELECT start_product AS product FROM acq),
lab_product AS (SELECT n AS product__n, s AS product FROM (SELECT lower(trim(product)) AS n, trim(product) AS s, row_number() OVER (PARTITION BY lower(trim(product)) ORDER BY count(*) DESC, trim(product)) AS rn FROM acq_p WHERE product IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT product__n, count(*) AS total_customers,
        count(CASE WHEN p = 'simple start' THEN 1 END) AS simplestart_changed_customers,
        count(CASE WHEN p = 'essentials' THEN 1 END) AS essentials_changed_customers,
        count(CASE WHEN p = 'plus' THEN 1 END) AS plus_changed_customers FROM mv GROUP BY 1)
SELECT l.product, g.total_customers, g.simplestart_changed_customers, g.essentials_changed_customers,
       g.plus_changed_customers FROM g LEFT JOIN lab_product l USING (product__n)
