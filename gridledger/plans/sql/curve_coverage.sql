-- Shape of each priced curve per trade date: ends, count, interior month gaps and late start.
WITH w AS (SELECT * FROM {{part_winning_lines}} x WHERE price IS NOT NULL),
g AS (
    SELECT feed, trade_date, series, MIN(role) AS role, MIN(strip) AS first_strip, MAX(strip) AS last_strip,
           COUNT(*) AS priced_strips, COUNT(DISTINCT year(strip) * 12 + month(strip)) AS months
    FROM w GROUP BY feed, trade_date, series
)
SELECT feed, trade_date, series, first_strip, last_strip, priced_strips,
       (year(last_strip) * 12 + month(last_strip)) - (year(first_strip) * 12 + month(first_strip)) + 1 - months AS gaps,
       first_strip > CASE WHEN feed = 'power' AND role <> 'capacity' THEN date_trunc('month', trade_date)::DATE
                          ELSE (date_trunc('month', trade_date) + INTERVAL 1 MONTH)::DATE END AS starts_late
FROM g
