-- Sets per number of hires.
WITH i AS (SELECT DISTINCT * FROM impressions), z AS (SELECT recommendation_id, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires FROM i WHERE recommendation_id IS NOT NULL GROUP BY 1)
SELECT hires, count(*) AS sets, count(*) / (SELECT count(*) FROM z) AS share FROM z GROUP BY 1
