-- Monthly realized price against the mean hub price of the month.
WITH m AS (SELECT plant_id, month, realized FROM {{monthly_plant_summary}} x),
h AS (
    SELECT plant_id, CAST(date_trunc('month', hub_date) AS DATE) AS month,
           CAST(SUM(hub_lmp) AS DOUBLE) / COUNT(hub_lmp) AS hub_avg
    FROM {{part_plant_hourly_prices}} y WHERE hub_lmp IS NOT NULL GROUP BY ALL
)
SELECT m.plant_id, m.month, m.realized, h.hub_avg, m.realized / NULLIF(h.hub_avg, 0) AS ratio
FROM m LEFT JOIN h USING (plant_id, month)
