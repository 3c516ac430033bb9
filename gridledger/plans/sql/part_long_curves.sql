-- Power and gas curves in long form (trade_date, strip, series, price), NULL prices kept.
SELECT trade_date, strip, series, price
FROM (SELECT trade_date, strip, ad_hub_on_peak, ad_hub_off_peak, zone_g_on_peak, zone_g_off_peak, zone_f_on_peak, zone_f_off_peak, mass_hub_on_peak, mass_hub_off_peak, houston_hub_on_peak_rt, houston_hub_off_peak_rt, houston_hub_on_peak_da, houston_hub_off_peak_da, indiana_hub_on_peak, indiana_hub_off_peak, hudson_valley_capacity FROM {{power_curves}} p0) p
UNPIVOT INCLUDE NULLS (price FOR series IN (ad_hub_on_peak, ad_hub_off_peak, zone_g_on_peak, zone_g_off_peak, zone_f_on_peak, zone_f_off_peak, mass_hub_on_peak, mass_hub_off_peak, houston_hub_on_peak_rt, houston_hub_off_peak_rt, houston_hub_on_peak_da, houston_hub_off_peak_da, indiana_hub_on_peak, indiana_hub_off_peak, hudson_valley_capacity))
UNION ALL
SELECT trade_date, strip, series, price
FROM (SELECT trade_date, strip, henry_hub, tgp_z4_200l, eastern_gas_south, iroquis_z2, algonquin, nwp_rockies FROM {{gas_curves}} g0) g
UNPIVOT INCLUDE NULLS (price FOR series IN (henry_hub, tgp_z4_200l, eastern_gas_south, iroquis_z2, algonquin, nwp_rockies))
