-- Wide gas forward curves: benchmark, basis curves and the benchmark's expiry per trade date and strip.
SELECT trade_date, strip,
       MAX(CASE WHEN series = 'henry_hub' THEN price END) AS henry_hub,
       MAX(CASE WHEN series = 'tgp_z4_200l' THEN price END) AS tgp_z4_200l,
       MAX(CASE WHEN series = 'eastern_gas_south' THEN price END) AS eastern_gas_south,
       MAX(CASE WHEN series = 'iroquis_z2' THEN price END) AS iroquis_z2,
       MAX(CASE WHEN series = 'algonquin' THEN price END) AS algonquin,
       MAX(CASE WHEN series = 'nwp_rockies' THEN price END) AS nwp_rockies,
       MAX(CASE WHEN series = 'henry_hub' THEN expiry END) AS henry_hub_expiration,
       strftime(trade_date, '%-m/%-d/%Y') || '-' || strftime(strip, '%-m/%-d/%Y') AS primary_key
FROM {{part_winning_lines}} w
WHERE feed = 'gas'
GROUP BY trade_date, strip
