-- Latest benchmark (Henry NG LD1 Futures) expiry per calendar month, over all gas history.
SELECT date_trunc('month', expiry_day)::DATE AS trade_month, MAX(expiry_day) AS expiry_date
FROM {{part_resolved_ledger}} l
WHERE feed = 'gas' AND hub = 'Henry' AND product = 'NG LD1 Futures' AND expiry_day IS NOT NULL
GROUP BY 1
