-- Weekdays between the first and last trade date of both feeds on which a feed has no report.
WITH covered AS (
    SELECT DISTINCT feed, trade_day AS d FROM {{part_resolved_ledger}} l WHERE trade_day IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM covered
), feeds AS (SELECT unnest(['power', 'gas']) AS feed)
SELECT f.feed, days.d AS missing_date
FROM feeds f, days
WHERE dayofweek(days.d) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.feed = f.feed AND c.d = days.d)
