-- Plant days held by several workbooks: revenue and output as first and as last stated.
WITH days AS (
    SELECT *, CAST(strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS DATE) AS date
    FROM {{part_both_sheets}} s WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), revenue AS (
    SELECT plant_id, date, source_file, MAX(received_at) AS received_at, COALESCE(SUM(value), 0) AS revenue
    FROM days WHERE sheet = 'revenue' GROUP BY ALL
), output AS (
    SELECT plant_id, date, source_file, COALESCE(SUM(value), 0) AS mw FROM days WHERE sheet = 'generation' GROUP BY ALL
), books AS (
    SELECT r.*, o.mw,
           ROW_NUMBER() OVER (PARTITION BY r.plant_id, r.date ORDER BY received_at, r.source_file) AS place,
           COUNT(*) OVER (PARTITION BY r.plant_id, r.date) AS versions
    FROM revenue r LEFT JOIN output o USING (plant_id, date, source_file)
)
SELECT a.plant_id, a.date, a.versions, a.revenue AS first_revenue, b.revenue AS last_revenue,
       b.revenue - a.revenue AS revenue_change, a.mw AS first_mw, b.mw AS last_mw, b.mw - a.mw AS mw_change
FROM books a JOIN books b ON a.plant_id = b.plant_id AND a.date = b.date AND a.place = 1 AND b.place = b.versions
WHERE a.versions > 1
