-- Wide power forward curves, one price column per power instrument, keyed by trade date and strip.
SELECT trade_date, strip,
       MAX(CASE WHEN series = 'ad_hub_on_peak' THEN price END) AS ad_hub_on_peak,
       MAX(CASE WHEN series = 'ad_hub_off_peak' THEN price END) AS ad_hub_off_peak,
       MAX(CASE WHEN series = 'zone_g_on_peak' THEN price END) AS zone_g_on_peak,
       MAX(CASE WHEN series = 'zone_g_off_peak' THEN price END) AS zone_g_off_peak,
       MAX(CASE WHEN series = 'zone_f_on_peak' THEN price END) AS zone_f_on_peak,
       MAX(CASE WHEN series = 'zone_f_off_peak' THEN price END) AS zone_f_off_peak,
       MAX(CASE WHEN series = 'mass_hub_on_peak' THEN price END) AS mass_hub_on_peak,
       MAX(CASE WHEN series = 'mass_hub_off_peak' THEN price END) AS mass_hub_off_peak,
       MAX(CASE WHEN series = 'houston_hub_on_peak_rt' THEN price END) AS houston_hub_on_peak_rt,
       MAX(CASE WHEN series = 'houston_hub_off_peak_rt' THEN price END) AS houston_hub_off_peak_rt,
       MAX(CASE WHEN series = 'houston_hub_on_peak_da' THEN price END) AS houston_hub_on_peak_da,
       MAX(CASE WHEN series = 'houston_hub_off_peak_da' THEN price END) AS houston_hub_off_peak_da,
       MAX(CASE WHEN series = 'indiana_hub_on_peak' THEN price END) AS indiana_hub_on_peak,
       MAX(CASE WHEN series = 'indiana_hub_off_peak' THEN price END) AS indiana_hub_off_peak,
       MAX(CASE WHEN series = 'hudson_valley_capacity' THEN price END) AS hudson_valley_capacity,
       strftime(trade_date, '%-m/%-d/%Y') || '-' || strftime(strip, '%-m/%-d/%Y') AS primary_key
FROM {{part_winning_lines}} w
WHERE feed = 'power'
GROUP BY trade_date, strip
