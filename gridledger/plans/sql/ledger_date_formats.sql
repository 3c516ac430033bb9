-- Per report file: date text format counts, unparseable values, blank trade dates, strips off the 1st.
WITH v AS (
    SELECT source_file, 'trade_date' AS field, trade_date AS text FROM cleared_settlements
    UNION ALL SELECT source_file, 'strip', strip FROM cleared_settlements
    UNION ALL SELECT source_file, 'expiration_date', expiration_date FROM cleared_settlements
), p AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(text, '%m/%d/%Y') AS DATE) END AS us, CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(text, '%Y-%m-%d') AS DATE) END AS iso FROM v
), g AS (
    SELECT source_file, COUNT(us) AS us_values, COUNT(iso) AS iso_values,
           COUNT(CASE WHEN text IS NOT NULL AND us IS NULL AND iso IS NULL THEN 1 END) AS bad_values,
           COUNT(CASE WHEN field = 'trade_date' AND text IS NULL THEN 1 END) AS blank_trade_dates,
           COUNT(CASE WHEN field = 'strip' AND day(COALESCE(us, iso)) <> 1 THEN 1 END) AS strips_not_first
    FROM p GROUP BY source_file
)
SELECT source_file,
       CASE WHEN us_values > 0 AND iso_values > 0 THEN 'mixed' WHEN us_values > 0 THEN 'us'
            WHEN iso_values > 0 THEN 'iso' END AS format,
       us_values, iso_values, bad_values, blank_trade_dates, strips_not_first
FROM g
