-- The daily settlement rows (same as daily_settlement).
SELECT * FROM {{daily_settlement}} d
