-- Per feed and curve key: the winning report file and how many files had a mapped line.
WITH m AS (
    SELECT l.feed, l.trade_day AS trade_date, l.strip_day AS strip, l.source_file, l.file_mtime
    FROM {{part_resolved_ledger}} l
    JOIN instrument_map i ON i.feed = l.feed AND i.hub = l.hub AND i.product = l.product
    WHERE l.trade_day IS NOT NULL AND l.strip_day IS NOT NULL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY feed, trade_date, strip ORDER BY file_mtime DESC, source_file DESC) AS rn,
           COUNT(DISTINCT source_file) OVER (PARTITION BY feed, trade_date, strip) AS candidates
    FROM m
)
SELECT feed, trade_date, strip, source_file, file_mtime, candidates FROM ranked WHERE rn = 1
