-- Rows with revenue but no status flag.
SELECT * FROM subscriber_months WHERE net_attrition = 0 AND open_subscriber = 0 AND new_subscriber = 0 AND revenue > 0
