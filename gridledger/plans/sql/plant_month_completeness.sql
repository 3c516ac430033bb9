-- Quarter-hour label coverage of each plant's latest monthly workbook, per sheet.
WITH r AS (
    SELECT plant_id, sheet, source_file, received_at, interval_label,
           CAST(date_trunc('month', try_strptime(interval_label, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
    FROM {{part_both_sheets}} b
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
      AND try_strptime(interval_label, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), per_book AS (
    SELECT plant_id, month, sheet, received_at, source_file, COUNT(DISTINCT interval_label) AS labels
    FROM r GROUP BY ALL
), latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, month, sheet ORDER BY received_at DESC, source_file DESC) AS rn
        FROM per_book
    ) WHERE rn = 1
), pm AS (
    SELECT plant_id, month,
           COALESCE(MAX(CASE WHEN sheet = 'revenue' THEN labels END), 0) AS revenue_labels,
           COALESCE(MAX(CASE WHEN sheet = 'generation' THEN labels END), 0) AS generation_labels
    FROM latest GROUP BY plant_id, month
), e AS (
    SELECT *, CAST(date_diff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE)) AS INTEGER) AS days,
           CAST(date_diff('second', CAST(month AS TIMESTAMP) AT TIME ZONE 'US/Central',
                          CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'US/Central') / 3600 AS INTEGER) AS hours
    FROM pm
)
SELECT plant_id, month, CAST((days * 24 - GREATEST(days * 24 - hours, 0)) * 4 AS INTEGER) AS expected,
       revenue_labels, generation_labels,
       (days * 24 - GREATEST(days * 24 - hours, 0)) * 4 - revenue_labels AS revenue_missing,
       (days * 24 - GREATEST(days * 24 - hours, 0)) * 4 - generation_labels AS generation_missing
FROM e
