-- The history the job leaves: exactly the rows of model_feed.
SELECT * FROM {{model_feed}} x
