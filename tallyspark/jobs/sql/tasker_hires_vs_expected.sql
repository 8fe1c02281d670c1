-- Hires of each tasker beside the sum of the hire rates of its display positions.
WITH d AS (SELECT DISTINCT * FROM impressions WHERE tasker_id IS NOT NULL AND position IS NOT NULL),
r AS (SELECT position, coalesce(sum(hired), 0) / count(*) AS rate FROM d GROUP BY 1)
SELECT tasker_id, count(*) AS shown, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires, sum(rate) AS expected_hires,
       coalesce(sum(hired), 0) / nullif(sum(rate), 0) AS hire_ratio FROM d JOIN r USING (position) GROUP BY 1
