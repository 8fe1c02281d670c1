-- Eligible (ever open) customers that cancelled and that came back, per signup type.
WITH r AS (SELECT * FROM subscriber_months WHERE customer_id IN
           (SELECT customer_id FROM subscriber_months GROUP BY 1 HAVING sum(open_subscriber) >= 1)),
lab_signup_type AS (SELECT n AS signup_type__n, s AS signup_type FROM (SELECT lower(trim(signup_type)) AS n, trim(signup_type) AS s, row_number() OVER (PARTITION BY lower(trim(signup_type)) ORDER BY count(*) DESC, trim(signup_type)) AS rn FROM r WHERE signup_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
g AS (SELECT lower(trim(signup_type)) AS signup_type__n,
        count(DISTINCT CASE WHEN net_attrition = -1 THEN customer_id END) AS churned,
        count(DISTINCT CASE WHEN net_attrition = 1 THEN customer_id END) AS returned FROM r GROUP BY 1)
SELECT l.signup_type, g.churned, g.returned FROM g LEFT JOIN lab_signup_type l USING (signup_type__n)
WHERE g.churned > 0 OR g.returned > 0
