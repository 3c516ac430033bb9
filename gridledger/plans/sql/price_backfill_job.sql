-- One real-time price per location and instant, the latest successful response winning.
SELECT location, date, instant_tz AT TIME ZONE 'UTC' AS instant, instant_tz AT TIME ZONE 'US/Central' AS market_time,
       rt_lmp
FROM {{part_hourly_prices}} h
