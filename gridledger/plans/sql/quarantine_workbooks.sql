-- Workbooks to hold back from settling, one row per workbook and reason.
WITH s AS (
    SELECT source_file, sheet,
           bool_or(interval_label = '(All)') AS has_total,
           bool_or(interval_label IS NOT NULL AND interval_label <> '(All)'
                   AND try_strptime(interval_label, '%Y-%m-%d %H:%M:%S') IS NULL) AS has_bad,
           MIN(plant_id) AS lo, MAX(plant_id) AS hi
    FROM {{part_both_sheets}} b GROUP BY source_file, sheet
), w AS (
    SELECT source_file, bool_or(sheet = 'revenue') AS has_revenue, bool_or(sheet = 'generation') AS has_generation,
           bool_or(NOT COALESCE(has_total, FALSE)) AS no_total, bool_or(COALESCE(has_bad, FALSE)) AS bad,
           MIN(lo) AS plant_id, MAX(hi) AS hi
    FROM s GROUP BY source_file
)
SELECT source_file, 'missing_revenue_sheet' AS reason, plant_id FROM w WHERE NOT has_revenue
UNION ALL SELECT source_file, 'missing_generation_sheet', plant_id FROM w WHERE NOT has_generation
UNION ALL SELECT source_file, 'no_total_row', plant_id FROM w WHERE no_total
UNION ALL SELECT source_file, 'bad_label', plant_id FROM w WHERE bad
UNION ALL SELECT source_file, 'two_plants', plant_id FROM w WHERE plant_id <> hi
