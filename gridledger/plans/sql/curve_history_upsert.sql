-- Power curve history from original reports, upserted with the curves of corrected reports:
-- every batch row, plus every history row whose (trade_date, strip) the batch does not hold.
WITH h AS (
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
FROM (-- Mapped lines of the winning file per (feed, trade_date, strip), one per series (copies collapsed).
WITH mapped AS (
    SELECT l.feed, l.source_file, l.file_mtime, l.sheet_row, l.trade_day AS trade_date, l.strip_day AS strip,
           m.column_name AS series, m.role, m.position, l.settlement_price AS price, l.expiry_day AS expiry
    FROM (-- Rows of power and gas report files with parsed dates; a blank trade_date takes its file's own date
-- (the file's one distinct parsed trade date, else NULL).
WITH feed_rows AS (
    SELECT *,
           CASE WHEN starts_with(source_file, 'icecleared_power') THEN 'power'
                WHEN starts_with(source_file, 'icecleared_gas') THEN 'gas' END AS feed,
           CASE WHEN regexp_full_match(trade_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trade_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS td,
           CASE WHEN regexp_full_match(strip, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(strip, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(strip, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(strip, '%Y-%m-%d') AS DATE) END AS strip_day,
           CASE WHEN regexp_full_match(expiration_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(expiration_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(expiration_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(expiration_date, '%Y-%m-%d') AS DATE) END AS expiry_day
    FROM (SELECT * FROM cleared_settlements WHERE NOT contains(source_file, '_corrected')) cleared_settlements
), files AS (
    SELECT source_file, CASE WHEN MIN(td) = MAX(td) THEN MIN(td) END AS file_trade_date
    FROM feed_rows GROUP BY source_file
)
SELECT r.*, CASE WHEN r.trade_date IS NULL THEN f.file_trade_date ELSE r.td END AS trade_day
FROM feed_rows r JOIN files f USING (source_file)
WHERE r.feed IS NOT NULL
) l
    JOIN instrument_map m ON m.feed = l.feed AND m.hub = l.hub AND m.product = l.product
    WHERE l.trade_day IS NOT NULL AND l.strip_day IS NOT NULL
), lines AS (
    SELECT feed, trade_date, strip, source_file, file_mtime, series,
           MIN(sheet_row) AS first_row, MAX(sheet_row) AS last_row,
           MAX(price) AS price, MAX(expiry) AS expiry, MIN(role) AS role, MIN(position) AS position
    FROM mapped GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN first_row <> last_row
                     OR COUNT(*) OVER (PARTITION BY feed, strip, source_file, series) > 1
                   THEN error('repeated mapped instrument') END AS bad
    FROM lines
), ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY feed, trade_date, strip ORDER BY file_mtime DESC, source_file DESC) AS rk
    FROM checked
)
SELECT feed, trade_date, strip, source_file, file_mtime, series, role, position, price, expiry
FROM ranked WHERE rk = 1 AND bad IS NULL
) w
WHERE feed = 'power'
GROUP BY trade_date, strip

), b AS (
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
FROM (-- Mapped lines of the winning file per (feed, trade_date, strip), one per series (copies collapsed).
WITH mapped AS (
    SELECT l.feed, l.source_file, l.file_mtime, l.sheet_row, l.trade_day AS trade_date, l.strip_day AS strip,
           m.column_name AS series, m.role, m.position, l.settlement_price AS price, l.expiry_day AS expiry
    FROM (-- Rows of power and gas report files with parsed dates; a blank trade_date takes its file's own date
-- (the file's one distinct parsed trade date, else NULL).
WITH feed_rows AS (
    SELECT *,
           CASE WHEN starts_with(source_file, 'icecleared_power') THEN 'power'
                WHEN starts_with(source_file, 'icecleared_gas') THEN 'gas' END AS feed,
           CASE WHEN regexp_full_match(trade_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trade_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS td,
           CASE WHEN regexp_full_match(strip, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(strip, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(strip, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(strip, '%Y-%m-%d') AS DATE) END AS strip_day,
           CASE WHEN regexp_full_match(expiration_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(expiration_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(expiration_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(expiration_date, '%Y-%m-%d') AS DATE) END AS expiry_day
    FROM (SELECT * FROM cleared_settlements WHERE contains(source_file, '_corrected')) cleared_settlements
), files AS (
    SELECT source_file, CASE WHEN MIN(td) = MAX(td) THEN MIN(td) END AS file_trade_date
    FROM feed_rows GROUP BY source_file
)
SELECT r.*, CASE WHEN r.trade_date IS NULL THEN f.file_trade_date ELSE r.td END AS trade_day
FROM feed_rows r JOIN files f USING (source_file)
WHERE r.feed IS NOT NULL
) l
    JOIN instrument_map m ON m.feed = l.feed AND m.hub = l.hub AND m.product = l.product
    WHERE l.trade_day IS NOT NULL AND l.strip_day IS NOT NULL
), lines AS (
    SELECT feed, trade_date, strip, source_file, file_mtime, series,
           MIN(sheet_row) AS first_row, MAX(sheet_row) AS last_row,
           MAX(price) AS price, MAX(expiry) AS expiry, MIN(role) AS role, MIN(position) AS position
    FROM mapped GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN first_row <> last_row
                     OR COUNT(*) OVER (PARTITION BY feed, strip, source_file, series) > 1
                   THEN error('repeated mapped instrument') END AS bad
    FROM lines
), ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY feed, trade_date, strip ORDER BY file_mtime DESC, source_file DESC) AS rk
    FROM checked
)
SELECT feed, trade_date, strip, source_file, file_mtime, series, role, position, price, expiry
FROM ranked WHERE rk = 1 AND bad IS NULL
) w
WHERE feed = 'power'
GROUP BY trade_date, strip

)
SELECT * FROM b
UNION ALL
SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.trade_date = h.trade_date AND b.strip = h.strip)
