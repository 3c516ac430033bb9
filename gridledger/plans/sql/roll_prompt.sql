-- Per gas trade date: prompt strip, governing expiry, roll decision, prompt price, first kept strip.
WITH g AS (
    SELECT trade_date, strip, henry_hub AS price FROM {{gas_curves}} c
), days AS (
    SELECT g.trade_date, (date_trunc('month', g.trade_date) + INTERVAL 1 MONTH)::DATE AS prompt_strip
    FROM g GROUP BY g.trade_date
), flagged AS (
    SELECT d.trade_date, d.prompt_strip, e.expiry_date, COALESCE(d.trade_date > e.expiry_date, FALSE) AS rolled
    FROM days d LEFT JOIN {{part_benchmark_expiries}} e ON e.trade_month = date_trunc('month', d.trade_date)::DATE
)
SELECT f.trade_date, f.prompt_strip, f.expiry_date, f.rolled,
       (SELECT MAX(price) FROM g WHERE g.trade_date = f.trade_date AND g.strip = f.prompt_strip) AS prompt_price,
       (SELECT MIN(strip) FROM g WHERE g.trade_date = f.trade_date AND g.strip >= f.prompt_strip
          AND NOT (f.rolled AND g.strip = f.prompt_strip)) AS first_kept_strip
FROM flagged f
