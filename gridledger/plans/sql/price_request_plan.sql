-- One price request per plant and month with a parseable revenue label.
WITH m AS (
    SELECT DISTINCT plant_id, CAST(date_trunc('month', try_strptime(interval_label, '%Y-%m-%d %H:%M:%S')) AS DATE) AS start_date
    FROM revenue_intervals
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
      AND try_strptime(interval_label, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT m.plant_id, m.start_date, CAST(m.start_date + INTERVAL 1 MONTH AS DATE) AS end_date,
       p.node_location || ',' || p.hub_location AS location_ids
FROM m JOIN plants p USING (plant_id)
