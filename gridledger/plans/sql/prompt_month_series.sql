-- Front-month price per series and trade date; the benchmark moves one month on after expiry.
WITH days AS (
    SELECT DISTINCT l.trade_date, l.series FROM {{part_long_curves}} l
), targets AS (
    SELECT d.series, d.trade_date,
           CASE WHEN d.series = 'henry_hub' AND COALESCE(d.trade_date > e.expiry_date, FALSE)
                THEN (date_trunc('month', d.trade_date) + INTERVAL 2 MONTH)::DATE
                ELSE (date_trunc('month', d.trade_date) + INTERVAL 1 MONTH)::DATE END AS strip
    FROM days d LEFT JOIN {{part_benchmark_expiries}} e ON e.trade_month = date_trunc('month', d.trade_date)::DATE
)
SELECT t.series, t.trade_date, t.strip, l.price
FROM targets t LEFT JOIN {{part_long_curves}} l
  ON l.series = t.series AND l.trade_date = t.trade_date AND l.strip = t.strip
