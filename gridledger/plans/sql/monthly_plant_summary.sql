-- Monthly settlement summary per plant.
SELECT plant_id, month, revenue, mw, mw_max,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(mw AS DOUBLE), 0) AS realized, lmp_min, lmp_max, basis, days
FROM (
    SELECT plant_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(COALESCE(SUM(gen_revenue), 0) AS DECIMAL(18,6)) AS revenue,
           CAST(COALESCE(SUM(gen_mw), 0) AS DECIMAL(18,6)) AS mw,
           MAX(gen_mw_max) AS mw_max, MIN(lmp_min) AS lmp_min, MAX(lmp_max) AS lmp_max,
           AVG(basis) AS basis, CAST(COUNT(*) AS INTEGER) AS days
    FROM {{daily_settlement}} d GROUP BY ALL
)
