-- Each report's own trade date (one distinct parsed value, else NULL) and its blank and bad cells.
WITH p AS (SELECT source_file, trade_date, CASE WHEN regexp_full_match(trade_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trade_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS td FROM cleared_settlements)
SELECT source_file, CASE WHEN MIN(td) = MAX(td) THEN MIN(td) END AS trade_date,
       COUNT(DISTINCT td) AS distinct_dates,
       COUNT(CASE WHEN trade_date IS NULL THEN 1 END) AS blank_rows,
       COUNT(CASE WHEN trade_date IS NOT NULL AND td IS NULL THEN 1 END) AS bad_rows
FROM p GROUP BY source_file
