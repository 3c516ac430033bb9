-- Daily energy per plant against registered capacity over the clock-aware market day.
WITH rows_ AS (
    SELECT plant_id, source_file, received_at,
           CAST(strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, output_mw AS value
    FROM generation_intervals
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), per_book AS (
    SELECT plant_id, date, received_at, source_file, SUM(value) AS total, MAX(value) AS peak, COUNT(value) AS readings
    FROM rows_ GROUP BY plant_id, date, received_at, source_file
), d AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, date ORDER BY received_at DESC, source_file DESC) AS rn
        FROM per_book
    ) WHERE rn = 1
), h AS (
    SELECT d.*, p.capacity_mw, p.commercial_date, p.retired_date,
           CAST(COALESCE(d.total, 0) * 0.25 AS DECIMAL(18,6)) AS energy_mwh,
           CAST(date_diff('second', CAST(d.date AS TIMESTAMP) AT TIME ZONE 'US/Central',
                          CAST(d.date + 1 AS TIMESTAMP) AT TIME ZONE 'US/Central') / 3600 AS INTEGER) AS day_hours
    FROM d JOIN plants p USING (plant_id)
)
SELECT plant_id, date, capacity_mw, energy_mwh, day_hours, readings, CAST(day_hours * 4 AS BIGINT) AS expected_readings,
       CAST(energy_mwh AS DOUBLE) / NULLIF(CAST(capacity_mw * day_hours AS DOUBLE), 0) AS capacity_factor,
       readings > 0 AND peak = 0 AS outage,
       date >= commercial_date AND (retired_date IS NULL OR date <= retired_date) AS in_service
FROM h
