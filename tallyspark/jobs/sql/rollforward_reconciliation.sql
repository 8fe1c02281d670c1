-- Gap of the open-base identity per month (row counts, repeats included).
WITH b AS (SELECT month_of, sum(open_subscriber) AS open_now, sum(new_subscriber) AS new_subscribers,
  count(CASE WHEN net_attrition = 1 THEN 1 END) AS resubscribed, count(CASE WHEN net_attrition = -1 THEN 1 END) AS churned
  FROM subscriber_months GROUP BY 1),
c AS (SELECT *, lag(open_now) OVER (ORDER BY month_of) AS open_prev FROM b)
SELECT month_of, CAST(open_prev AS BIGINT) AS open_prev, CAST(new_subscribers AS BIGINT) AS new_subscribers, resubscribed,
  churned, CAST(open_now AS BIGINT) AS open_now,
  CAST(open_now - (open_prev + new_subscribers + resubscribed - churned) AS BIGINT) AS gap
FROM c WHERE open_prev IS NOT NULL
