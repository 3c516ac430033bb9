-- Fleet totals per reference hub and day.
SELECT hub_location, date, plants, gen_revenue, gen_mw,
       CAST(gen_revenue AS DOUBLE) / NULLIF(CAST(gen_mw AS DOUBLE), 0) AS realized
FROM (
    SELECT p.hub_location, d.date, COUNT(DISTINCT d.plant_id) AS plants,
           CAST(COALESCE(SUM(d.gen_revenue), 0) AS DECIMAL(18,6)) AS gen_revenue,
           CAST(COALESCE(SUM(d.gen_mw), 0) AS DECIMAL(18,6)) AS gen_mw
    FROM {{daily_settlement}} d JOIN plants p USING (plant_id)
    GROUP BY p.hub_location, d.date
)
