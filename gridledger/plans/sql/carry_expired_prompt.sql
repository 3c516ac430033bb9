-- Model feed plus the dropped benchmark prompt row carried at the last earlier kept, priced value.
WITH r AS (
    SELECT * FROM {{part_model_rows}} x
    WHERE series IN ('ad_hub_on_peak', 'ad_hub_off_peak', 'henry_hub', 'eastern_gas_south', 'tgp_z4_200l')
)
SELECT trade_date, series, CAST(date_diff('month', start, strip) AS INTEGER) AS slot, strip, price, FALSE AS carried FROM r WHERE NOT dropped
UNION ALL
SELECT d.trade_date, d.series, 0 AS slot, d.strip,
       (SELECT k.price FROM r k
        WHERE k.series = 'henry_hub' AND k.strip = d.strip AND k.trade_date < d.trade_date
          AND NOT k.dropped AND k.price IS NOT NULL
        ORDER BY k.trade_date DESC LIMIT 1) AS price,
       TRUE AS carried
FROM r d WHERE d.dropped
