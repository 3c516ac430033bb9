-- The history the job leaves: exactly the rows of power_curves.
SELECT * FROM {{power_curves}} x
