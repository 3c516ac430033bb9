-- Per month holding a gas trade date: the governing benchmark expiry and trade dates after it.
WITH days AS (
    SELECT DISTINCT trade_day AS trade_date FROM {{part_resolved_ledger}} l
    WHERE feed = 'gas' AND trade_day IS NOT NULL
)
SELECT date_trunc('month', d.trade_date)::DATE AS trade_month, MAX(e.expiry_date) AS expiry_date,
       COUNT(*) AS trade_dates, COUNT(CASE WHEN d.trade_date > e.expiry_date THEN 1 END) AS rolled_dates
FROM days d LEFT JOIN {{part_benchmark_expiries}} e ON e.trade_month = date_trunc('month', d.trade_date)::DATE
GROUP BY 1
