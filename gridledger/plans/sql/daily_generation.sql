-- Daily summed and peak telemetered output per plant, from the latest workbook holding each day.
WITH rows_ AS (
    SELECT plant_id, source_file, received_at,
           CAST(strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, output_mw AS value
    FROM generation_intervals
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), per_book AS (
    SELECT plant_id, date, received_at, source_file, SUM(value) AS total, MAX(value) AS peak
    FROM rows_ GROUP BY plant_id, date, received_at, source_file
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, date ORDER BY received_at DESC, source_file DESC) AS rn
    FROM per_book
)
SELECT plant_id, date, CAST(COALESCE(total, 0) AS DECIMAL(18,6)) AS gen_mw, peak AS gen_mw_max
FROM ranked WHERE rn = 1
