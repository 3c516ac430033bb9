-- Daily revenue and its part from intervals with a negative node price, from the latest workbook holding each day.
WITH labelled AS (
    SELECT *, strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS label
    FROM revenue_intervals WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), ranked AS (
    SELECT *, date_trunc('hour', label) AS hour,
           DENSE_RANK() OVER (PARTITION BY plant_id, label::DATE ORDER BY received_at DESC, source_file DESC) AS place
    FROM labelled
), stepped AS (
    SELECT *, label < LAG(label) OVER (PARTITION BY plant_id, source_file, hour ORDER BY sheet_row, label) AS back
    FROM ranked WHERE place = 1
), timed AS (
    SELECT *, COALESCE(BOOL_OR(back) OVER (PARTITION BY plant_id, source_file, hour ORDER BY sheet_row, label
                                           ROWS UNBOUNDED PRECEDING), FALSE) AS later
    FROM stepped
), prices AS (
    -- Of the two instants that share an autumn wall hour, the second has place 2.
    SELECT plant_id, market_time, node_lmp, instant AT TIME ZONE 'UTC' AS instant_tz FROM {{hourly_basis}} b
), placed AS (
    SELECT *, (instant_tz - INTERVAL 1 HOUR) AT TIME ZONE 'US/Central' = market_time AS second_hour,
           (instant_tz + INTERVAL 1 HOUR) AT TIME ZONE 'US/Central' = market_time AS first_hour
    FROM prices
)
SELECT t.plant_id, t.label::DATE AS date,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,6)) AS gen_revenue,
       CAST(COALESCE(SUM(amount) FILTER (node_lmp < 0), 0) AS DECIMAL(18,6)) AS negative_revenue,
       COUNT(*) FILTER (node_lmp < 0) AS negative_rows,
       COUNT(*) FILTER (node_lmp IS NULL) AS unpriced_rows
FROM timed t LEFT JOIN placed p
  ON p.plant_id = t.plant_id AND p.market_time = t.hour
 AND CASE WHEN p.second_hour THEN t.later WHEN p.first_hour THEN NOT t.later ELSE TRUE END
GROUP BY t.plant_id, t.label::DATE
