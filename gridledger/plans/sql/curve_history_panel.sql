-- All power and gas curves on one panel keyed by trade date and strip (full outer join of both).
SELECT COALESCE(p.trade_date, g.trade_date) AS trade_date, COALESCE(p.strip, g.strip) AS strip,
       p.ad_hub_on_peak, p.ad_hub_off_peak, p.zone_g_on_peak, p.zone_g_off_peak, p.zone_f_on_peak, p.zone_f_off_peak, p.mass_hub_on_peak, p.mass_hub_off_peak, p.houston_hub_on_peak_rt, p.houston_hub_off_peak_rt, p.houston_hub_on_peak_da, p.houston_hub_off_peak_da, p.indiana_hub_on_peak, p.indiana_hub_off_peak, p.hudson_valley_capacity,
       g.henry_hub, g.tgp_z4_200l, g.eastern_gas_south, g.iroquis_z2, g.algonquin, g.nwp_rockies, g.henry_hub_expiration
FROM {{power_curves}} p
FULL OUTER JOIN {{gas_curves}} g ON p.trade_date = g.trade_date AND p.strip = g.strip
