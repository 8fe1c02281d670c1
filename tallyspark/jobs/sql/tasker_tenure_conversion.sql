WITH shown AS (
  SELECT DISTINCT * FROM impressions WHERE hourly_rate IS NOT NULL AND num_completed_tasks >= 0),
banded AS (
  SELECT *, 5.0 * floor(hourly_rate / 5) AS rate_low,
         (SELECT max(b) FROM (SELECT 0 AS b UNION ALL SELECT CAST(2 ** i AS BIGINT) FROM range(40) t(i)) WHERE b <= num_completed_tasks) AS tasks_low
  FROM shown),
usual AS (SELECT *, sum(hired) OVER (PARTITION BY rate_low) / count(*) OVER (PARTITION BY rate_low) AS rate FROM banded)
SELECT tasks_low, CAST(rate_low AS DOUBLE) AS rate_low, count(*) AS shown, count(DISTINCT tasker_id) AS taskers, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires,
       coalesce(sum(hired), 0) / count(*) AS hire_rate, sum(rate) AS expected_hires
FROM usual GROUP BY GROUPING SETS ((tasks_low, rate_low), (tasks_low))
