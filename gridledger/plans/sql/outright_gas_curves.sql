-- Outright gas prices: benchmark plus each basis curve, per trade date and strip.
SELECT trade_date, strip,
       CAST(henry_hub + tgp_z4_200l AS DECIMAL(18,6)) AS tgp_z4_200l,
       CAST(henry_hub + eastern_gas_south AS DECIMAL(18,6)) AS eastern_gas_south,
       CAST(henry_hub + iroquis_z2 AS DECIMAL(18,6)) AS iroquis_z2,
       CAST(henry_hub + algonquin AS DECIMAL(18,6)) AS algonquin,
       CAST(henry_hub + nwp_rockies AS DECIMAL(18,6)) AS nwp_rockies
FROM {{gas_curves}} g
