-- Rows of power and gas report files with parsed dates; a blank trade_date takes its file's own date
-- (the file's one distinct parsed trade date, else NULL).
WITH feed_rows AS (
    SELECT *,
           CASE WHEN starts_with(source_file, 'icecleared_power') THEN 'power'
                WHEN starts_with(source_file, 'icecleared_gas') THEN 'gas' END AS feed,
           CASE WHEN regexp_full_match(trade_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trade_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS td,
           CASE WHEN regexp_full_match(strip, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(strip, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(strip, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(strip, '%Y-%m-%d') AS DATE) END AS strip_day,
           CASE WHEN regexp_full_match(expiration_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(expiration_date, '%m/%d/%Y') AS DATE) WHEN regexp_full_match(expiration_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(expiration_date, '%Y-%m-%d') AS DATE) END AS expiry_day
    FROM cleared_settlements
), files AS (
    SELECT source_file, CASE WHEN MIN(td) = MAX(td) THEN MIN(td) END AS file_trade_date
    FROM feed_rows GROUP BY source_file
)
SELECT r.*, CASE WHEN r.trade_date IS NULL THEN f.file_trade_date ELSE r.td END AS trade_day
FROM feed_rows r JOIN files f USING (source_file)
WHERE r.feed IS NOT NULL
