-- Mapped lines of the winning file per (feed, trade_date, strip), one per series (copies collapsed).
WITH mapped AS (
    SELECT l.feed, l.source_file, l.file_mtime, l.sheet_row, l.trade_day AS trade_date, l.strip_day AS strip,
           m.column_name AS series, m.role, m.position, l.settlement_price AS price, l.expiry_day AS expiry
    FROM {{part_resolved_ledger}} l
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
