-- Trade dates of each curve history: full detail for twelve months, month-ends before them.
WITH days AS (
    SELECT 'power' AS feed, trade_date, COUNT(*) AS strips FROM {{power_curves}} p GROUP BY trade_date
    UNION ALL
    SELECT 'gas', trade_date, COUNT(*) FROM {{gas_curves}} g GROUP BY trade_date
), marked AS (
    SELECT *, date_trunc('month', MAX(trade_date) OVER (PARTITION BY feed)) - INTERVAL 11 MONTH AS full_from,
           MAX(trade_date) OVER (PARTITION BY feed, date_trunc('month', trade_date)) AS month_end
    FROM days
)
SELECT feed, trade_date,
       CASE WHEN trade_date >= full_from THEN 'full' WHEN trade_date = month_end THEN 'month_end' ELSE 'drop' END AS tier, strips
FROM marked
