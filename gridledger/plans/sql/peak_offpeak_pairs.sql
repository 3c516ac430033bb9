-- Peak and off-peak prices of each power hub per trade date and strip, with their spread.
WITH pairs AS (
    SELECT p.column_name AS series, p.hub, 'peak' AS side FROM instrument_map p
    WHERE p.feed = 'power' AND p.role = 'peak'
    UNION ALL
    SELECT o.column_name, p.hub, 'off_peak' FROM instrument_map o
    JOIN instrument_map p ON p.feed = 'power' AND p.role = 'peak' AND o.hub = p.hub || ' Off-Peak'
    WHERE o.feed = 'power' AND o.role = 'off_peak'
), g AS (
    SELECT c.trade_date, pr.hub, c.strip,
           MAX(CASE WHEN pr.side = 'peak' THEN c.price END) AS peak,
           MAX(CASE WHEN pr.side = 'off_peak' THEN c.price END) AS off_peak
    FROM {{curve_points}} c JOIN pairs pr USING (series)
    WHERE c.feed = 'power'
    GROUP BY c.trade_date, pr.hub, c.strip
)
SELECT trade_date, hub, strip, peak, off_peak, CAST(peak - off_peak AS DECIMAL(18,6)) AS spread FROM g
