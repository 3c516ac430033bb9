-- Interval labels occurring more than once in a sheet; the autumn repeated 01:00 hour is flagged.
WITH g AS (
    SELECT source_file, sheet, interval_label, COUNT(*) AS occurrences,
           COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
    FROM {{part_both_sheets}} b
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
    GROUP BY ALL HAVING COUNT(*) > 1
)
SELECT *, COALESCE((SELECT month(t) = 11 AND day(t) <= 7 AND dayofweek(t) = 0 AND hour(t) = 1
                    FROM (SELECT try_strptime(g.interval_label, '%Y-%m-%d %H:%M:%S') AS t)), FALSE) AS clock_change
FROM g
