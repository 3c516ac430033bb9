-- Forward rows (strip on or after the month after the trade date) with roll flags.
SELECT l.trade_date, l.series, l.strip, l.price,
       (date_trunc('month', l.trade_date) + INTERVAL 1 MONTH)::DATE AS start,
       e.expiry_date,
       COALESCE(l.trade_date > e.expiry_date, FALSE) AS rolled,
       (l.series = 'henry_hub' AND COALESCE(l.trade_date > e.expiry_date, FALSE)
        AND l.strip = (date_trunc('month', l.trade_date) + INTERVAL 1 MONTH)::DATE) AS dropped
FROM {{part_long_curves}} l
LEFT JOIN {{part_benchmark_expiries}} e ON e.trade_month = date_trunc('month', l.trade_date)::DATE
WHERE l.strip >= (date_trunc('month', l.trade_date) + INTERVAL 1 MONTH)::DATE
