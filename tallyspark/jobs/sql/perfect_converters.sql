-- Taskers hired every time they were shown.
WITH i AS (SELECT DISTINCT * FROM impressions), t AS (SELECT tasker_id, count(*) AS shown, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires FROM i WHERE tasker_id IS NOT NULL GROUP BY 1)
SELECT tasker_id, shown FROM t WHERE hires = shown AND shown >= 1
