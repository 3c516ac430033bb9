-- The history the job leaves: exactly the rows of gas_curves.
SELECT * FROM {{gas_curves}} x
