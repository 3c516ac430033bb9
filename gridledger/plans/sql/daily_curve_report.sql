-- Prompt price of every curve, its change on the same strip, and the averages of twelve months and of next year.
WITH curves AS MATERIALIZED (
    SELECT * FROM {{part_long_curves}} l
), prompts AS (
    SELECT *, LAG(trade_date) OVER (PARTITION BY series ORDER BY trade_date) AS last_date FROM {{prompt_month_series}} p
)
SELECT p.trade_date, p.series, p.strip AS prompt_strip, p.price AS prompt_price,
       CAST(p.price - b.price AS DECIMAL(18,6)) AS prompt_change,
       (SELECT CASE WHEN COUNT(c.price) = 12 THEN CAST(SUM(c.price) AS DOUBLE) / 12 END FROM curves c
        WHERE c.series = p.series AND c.trade_date = p.trade_date AND day(c.strip) = 1
          AND c.strip >= p.strip AND c.strip < p.strip + INTERVAL 12 MONTH) AS next_12,
       (SELECT CASE WHEN COUNT(c.price) = 12 THEN CAST(SUM(c.price) AS DOUBLE) / 12 END FROM curves c
        WHERE c.series = p.series AND c.trade_date = p.trade_date AND day(c.strip) = 1
          AND year(c.strip) = year(p.trade_date) + 1) AS next_year
FROM prompts p LEFT JOIN curves b ON b.series = p.series AND b.trade_date = p.last_date AND b.strip = p.strip
