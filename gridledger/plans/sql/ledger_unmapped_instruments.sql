-- Hub and product labels of each feed that the instrument map misses, with near-miss map columns.
WITH r AS (
    SELECT CASE WHEN starts_with(source_file, 'icecleared_power') THEN 'power'
                WHEN starts_with(source_file, 'icecleared_gas') THEN 'gas' END AS feed, *
    FROM cleared_settlements
), g AS (
    SELECT feed, hub, product, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files
    FROM r WHERE feed IS NOT NULL GROUP BY feed, hub, product
)
SELECT g.feed, g.hub, g.product, g.rows, g.files,
       (SELECT MIN(m.column_name) FROM instrument_map m
        WHERE m.feed = g.feed AND lower(trim(m.hub)) = lower(trim(g.hub))
          AND lower(trim(m.product)) = lower(trim(g.product))) AS near_match
FROM g
WHERE NOT EXISTS (SELECT 1 FROM instrument_map m WHERE m.feed = g.feed AND m.hub = g.hub AND m.product = g.product)
