-- Hire rate per display position.
WITH i AS (SELECT DISTINCT * FROM impressions)
SELECT position, count(*) AS shown, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires, coalesce(sum(hired), 0) / count(*) AS hire_rate
FROM i WHERE position IS NOT NULL GROUP BY 1
