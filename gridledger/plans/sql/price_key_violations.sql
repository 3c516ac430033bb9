-- Location-hours delivered more than once across successful responses.
SELECT location, instant_tz AT TIME ZONE 'UTC' AS instant, COUNT(*) AS records,
       COUNT(DISTINCT response_id) AS responses,
       COUNT(DISTINCT rt_lmp) + MAX(CASE WHEN rt_lmp IS NULL THEN 1 ELSE 0 END) AS distinct_prices,
       COUNT(DISTINCT rt_lmp) + MAX(CASE WHEN rt_lmp IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM {{part_price_records}} r
GROUP BY location, instant_tz
HAVING COUNT(*) > 1
