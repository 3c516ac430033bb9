-- The model's five input curves, benchmark prompt dropped after expiry, slotted by month offset.
SELECT trade_date, series, CAST(date_diff('month', start, strip) AS INTEGER) AS slot, strip, price
FROM {{part_model_rows}} r
WHERE series IN ('ad_hub_on_peak', 'ad_hub_off_peak', 'henry_hub', 'eastern_gas_south', 'tgp_z4_200l')
  AND NOT dropped
