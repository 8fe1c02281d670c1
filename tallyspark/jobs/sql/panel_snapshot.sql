-- The working copy equals the source panel.
SELECT * FROM subscriber_months
