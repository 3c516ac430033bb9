-- Daily statistics of every reference hub, each hub hour once.
SELECT location AS hub, date, COUNT(DISTINCT CASE WHEN rt_lmp IS NOT NULL THEN instant_tz END) AS hours,
       MIN(rt_lmp) AS lmp_min, MAX(rt_lmp) AS lmp_max,
       CAST(SUM(rt_lmp) AS DOUBLE) / NULLIF(COUNT(rt_lmp), 0) AS lmp_mean,
       COUNT(CASE WHEN rt_lmp < 0 THEN 1 END) AS negative_hours
FROM {{part_hourly_prices}} h
WHERE location IN (SELECT hub_location FROM plants)
GROUP BY location, date
