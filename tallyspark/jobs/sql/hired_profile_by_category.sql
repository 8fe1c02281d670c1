-- Average position, rate and completed tasks of hired rows per category.
WITH i AS (SELECT DISTINCT * FROM impressions)
SELECT category, count(*) AS hires, avg(position) AS avg_position, avg(hourly_rate) AS avg_hourly_rate,
  avg(num_completed_tasks) AS avg_completed_tasks FROM i WHERE hired = 1 GROUP BY 1
