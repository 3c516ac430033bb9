-- One record per location and instant over successful bodies; the latest response wins.
SELECT location, date, instant_tz, rt_lmp FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY location, instant_tz
                                 ORDER BY requested_at DESC, response_id DESC, record_no DESC) AS rn
    FROM {{part_price_records}} r
) WHERE rn = 1
