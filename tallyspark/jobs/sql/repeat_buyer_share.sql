-- Percentage of registered users linked to two or more distinct orders.
WITH u AS (SELECT DISTINCT user_id FROM user_sheet WHERE user_id IS NOT NULL),
r AS (SELECT user_id FROM (SELECT DISTINCT user_id, order_id FROM user_order_sheet) GROUP BY 1 HAVING count(*) >= 2)
SELECT coalesce(100.0 * (SELECT count(*) FROM u WHERE user_id IN (SELECT user_id FROM r)) / nullif((SELECT count(*) FROM u), 0), 0.0) AS proportion
