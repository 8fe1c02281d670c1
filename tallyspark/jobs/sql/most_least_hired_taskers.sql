-- Taskers at the maximum and the minimum hire count.
WITH i AS (SELECT DISTINCT * FROM impressions), t AS (SELECT tasker_id, count(*) AS shown, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires FROM i WHERE tasker_id IS NOT NULL GROUP BY 1)
SELECT 'most' AS extreme, tasker_id, hires FROM t WHERE hires = (SELECT max(hires) FROM t)
UNION ALL SELECT 'least', tasker_id, hires FROM t WHERE hires = (SELECT min(hires) FROM t)
