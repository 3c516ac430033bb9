-- Label profile of every workbook sheet.
WITH r AS (
    SELECT *, interval_label IS NOT NULL AND interval_label <> '(All)' AS is_interval,
           try_strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS t
    FROM {{part_both_sheets}} b
)
SELECT source_file, sheet,
       COUNT(CASE WHEN interval_label = '(All)' THEN 1 END) AS total_rows,
       COUNT(CASE WHEN interval_label IS NULL THEN 1 END) AS blank_rows,
       COUNT(CASE WHEN is_interval AND t IS NOT NULL THEN 1 END) AS parsed_rows,
       COUNT(CASE WHEN is_interval AND t IS NULL THEN 1 END) AS bad_rows,
       MIN(CASE WHEN is_interval THEN CAST(t AS DATE) END) AS first_day,
       MAX(CASE WHEN is_interval THEN CAST(t AS DATE) END) AS last_day,
       COUNT(CASE WHEN is_interval AND t IS NOT NULL AND value IS NULL THEN 1 END) AS null_values
FROM r GROUP BY source_file, sheet
