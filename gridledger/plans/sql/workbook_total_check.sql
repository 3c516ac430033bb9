-- Each sheet's '(All)' grand total against the sum of its interval rows.
WITH r AS (SELECT * FROM {{part_both_sheets}} b),
g AS (
    SELECT source_file, sheet, MIN(plant_id) AS plant_id,
           CAST(COALESCE(SUM(CASE WHEN interval_label IS NOT NULL AND interval_label <> '(All)' THEN value END), 0) AS DECIMAL(18,6)) AS computed,
           COUNT(CASE WHEN interval_label IS NOT NULL AND interval_label <> '(All)' THEN 1 END) AS interval_rows
    FROM r GROUP BY source_file, sheet
), t AS (
    SELECT source_file, sheet, value AS reported FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, sheet ORDER BY sheet_row) AS rn
        FROM r WHERE interval_label = '(All)'
    ) WHERE rn = 1
)
SELECT g.source_file, g.sheet, g.plant_id, t.reported, g.computed,
       CAST(t.reported - g.computed AS DECIMAL(18,6)) AS difference, g.interval_rows
FROM g LEFT JOIN t USING (source_file, sheet)
