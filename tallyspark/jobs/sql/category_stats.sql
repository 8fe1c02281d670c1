-- n, median, mean, min, max of each measure per category for hired, not hired and all rows.
WITH i AS (SELECT DISTINCT * FROM impressions),
l AS (SELECT category, hired, 'position' AS measure, CAST(position AS DOUBLE) AS v FROM i
      UNION ALL SELECT category, hired, 'hourly_rate', hourly_rate FROM i
      UNION ALL SELECT category, hired, 'num_completed_tasks', CAST(num_completed_tasks AS DOUBLE) FROM i),
g AS (SELECT category, CASE WHEN hired = 1 THEN 'hired' WHEN hired = 0 THEN 'not_hired' END AS grp, measure, v FROM l
      UNION ALL SELECT category, 'all', measure, v FROM l)
SELECT category, grp, measure, count(v) AS n, median(v) AS median, avg(v) AS mean, min(v) AS min, max(v) AS max
FROM g WHERE grp IS NOT NULL GROUP BY 1, 2, 3
