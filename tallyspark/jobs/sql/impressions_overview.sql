-- Sets, taskers and set sizes of the impression log.
WITH i AS (SELECT DISTINCT * FROM impressions), z AS (SELECT recommendation_id, count(position) AS size FROM i WHERE recommendation_id IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM i) AS rows, (SELECT count(*) FROM z) AS sets,
  (SELECT count(*) FROM i WHERE recommendation_id IS NULL) AS null_set_rows, (SELECT count(DISTINCT tasker_id) FROM i) AS taskers,
  (SELECT avg(size) FROM z) AS mean_set_size, (SELECT CAST(median(size) AS DOUBLE) FROM z) AS median_set_size
