-- Hire rate by category and 5-wide band of the hourly rate shown.
SELECT category, 5.0 * floor(hourly_rate / 5) AS band_low, count(*) AS shown, count(DISTINCT tasker_id) AS taskers,
       CAST(sum(hired) AS BIGINT) AS hires, sum(hired) / count(*) AS hire_rate
FROM (SELECT DISTINCT * FROM impressions WHERE hourly_rate IS NOT NULL) GROUP BY 1, 2
