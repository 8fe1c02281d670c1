-- Sets per set size.
WITH i AS (SELECT DISTINCT * FROM impressions), z AS (SELECT recommendation_id, count(position) AS set_size FROM i WHERE recommendation_id IS NOT NULL GROUP BY 1)
SELECT set_size, count(*) AS sets, count(*) / (SELECT count(*) FROM z) AS share FROM z GROUP BY 1
