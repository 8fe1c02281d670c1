-- Distinct impression rows passing the row rules, in sets with one category and at most one hire.
WITH i AS (SELECT DISTINCT * FROM impressions),
r AS (SELECT * FROM i WHERE recommendation_id IS NOT NULL AND tasker_id IS NOT NULL AND position IS NOT NULL AND position >= 1
      AND hired IN (0, 1) AND NOT coalesce(hourly_rate < 0, false) AND NOT coalesce(num_completed_tasks < 0, false)),
s AS (SELECT recommendation_id FROM r GROUP BY 1 HAVING count(DISTINCT category) <= 1 AND sum(hired) <= 1)
SELECT * FROM r WHERE recommendation_id IN (SELECT recommendation_id FROM s)
