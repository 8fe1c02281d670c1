-- Panel rows dated before the subscription month.
SELECT * FROM subscriber_months WHERE subscription_month > month_of
