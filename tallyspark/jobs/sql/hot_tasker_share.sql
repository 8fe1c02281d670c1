-- The ten most shown taskers with their shares of impressions and hires.
WITH i AS (SELECT DISTINCT * FROM impressions), t AS (SELECT tasker_id, count(*) AS shown, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires FROM i WHERE tasker_id IS NOT NULL GROUP BY 1), k AS (SELECT *, row_number() OVER (ORDER BY shown DESC, tasker_id) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, tasker_id, shown, hires, shown / (SELECT sum(shown) FROM t) AS shown_share,
  hires / nullif((SELECT sum(hires) FROM t), 0) AS hire_share FROM k WHERE rank <= 10
