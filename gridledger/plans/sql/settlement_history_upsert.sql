-- Daily history from original workbooks, upserted with the rows of re-sent ('_rev') workbooks:
-- every batch row, plus every history row whose (plant_id, date) the batch does not hold.
WITH h AS (
-- One settlement row per plant and revenue day with realized price and price statistics.
SELECT r.plant_id, r.date, r.gen_revenue, g.gen_mw, g.gen_mw_max, p.lmp_min,
       CAST(r.gen_revenue AS DOUBLE) / NULLIF(CAST(g.gen_mw AS DOUBLE), 0) AS lmp_realized,
       p.lmp_max, p.basis
FROM (-- Daily credit-positive revenue per plant, from the latest workbook holding each day.
WITH rows_ AS (
    SELECT plant_id, source_file, received_at,
           CAST(strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, amount AS value
    FROM (SELECT * FROM revenue_intervals WHERE NOT contains(source_file, '_rev')) revenue_intervals
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), per_book AS (
    SELECT plant_id, date, received_at, source_file, SUM(value) AS total
    FROM rows_ GROUP BY plant_id, date, received_at, source_file
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, date ORDER BY received_at DESC, source_file DESC) AS rn
    FROM per_book
)
SELECT plant_id, date, CAST(COALESCE(total, 0) AS DECIMAL(18,6)) AS gen_revenue
FROM ranked WHERE rn = 1
) r
LEFT JOIN (-- Daily summed and peak telemetered output per plant, from the latest workbook holding each day.
WITH rows_ AS (
    SELECT plant_id, source_file, received_at,
           CAST(strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, output_mw AS value
    FROM (SELECT * FROM generation_intervals WHERE NOT contains(source_file, '_rev')) generation_intervals
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), per_book AS (
    SELECT plant_id, date, received_at, source_file, SUM(value) AS total, MAX(value) AS peak
    FROM rows_ GROUP BY plant_id, date, received_at, source_file
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, date ORDER BY received_at DESC, source_file DESC) AS rn
    FROM per_book
)
SELECT plant_id, date, CAST(COALESCE(total, 0) AS DECIMAL(18,6)) AS gen_mw, peak AS gen_mw_max
FROM ranked WHERE rn = 1
) g ON r.plant_id = g.plant_id AND r.date = g.date
LEFT JOIN (-- Daily node price extremes and mean basis (node minus hub where both are priced) per plant.
SELECT plant_id, date,
       MIN(node_lmp) AS lmp_min, MAX(node_lmp) AS lmp_max,
       CAST(SUM(node_lmp - hub_lmp) AS DOUBLE) / NULLIF(COUNT(node_lmp - hub_lmp), 0) AS basis
FROM (-- Node and hub price per plant and instant, from status-200 responses listing the plant's node;
-- each location and instant once, the latest response winning.
WITH ok AS (
    SELECT response_id, requested_at, location_ids, body FROM price_responses WHERE status_code = 200
), listed AS (
    SELECT DISTINCT response_id, requested_at, body, trim(unnest(string_split(location_ids, ','))) AS listed FROM ok
), paired AS (
    SELECT l.response_id, l.requested_at, l.body, p.plant_id, p.node_location, p.hub_location
    FROM listed l JOIN plants p ON l.listed = p.node_location
), parsed AS (
    SELECT *, from_json(body, '{"lmp":[{"location":"VARCHAR","date":"VARCHAR","timestamp":"VARCHAR","rt_lmp":"DECIMAL(18,6)"}]}').lmp AS lmp
    FROM paired
), recs AS (
    SELECT plant_id, node_location, hub_location, response_id, requested_at,
           generate_subscripts(lmp, 1) AS record_no, unnest(lmp) AS r
    FROM parsed
), roles AS (
    SELECT plant_id, response_id, requested_at, record_no,
           CASE WHEN r.location = node_location THEN 'node' WHEN r.location = hub_location THEN 'hub' END AS role,
           CAST(r.date AS DATE) AS date,
           CAST(r.timestamp AS TIMESTAMPTZ) AS instant_tz,
           r.rt_lmp AS rt_lmp
    FROM recs
), best AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, role, instant_tz
                                     ORDER BY requested_at DESC, response_id DESC, record_no DESC) AS rn
        FROM roles WHERE role IS NOT NULL
    ) WHERE rn = 1
)
SELECT COALESCE(n.plant_id, h.plant_id) AS plant_id,
       COALESCE(n.instant_tz, h.instant_tz) AS instant_tz,
       COALESCE(n.date, h.date) AS date,
       n.date AS node_date, h.date AS hub_date,
       n.rt_lmp AS node_lmp, h.rt_lmp AS hub_lmp
FROM (SELECT * FROM best WHERE role = 'node') n
FULL OUTER JOIN (SELECT * FROM best WHERE role = 'hub') h
  ON n.plant_id = h.plant_id AND n.instant_tz = h.instant_tz
) h
GROUP BY plant_id, date
) p ON r.plant_id = p.plant_id AND r.date = p.date

), b AS (
-- One settlement row per plant and revenue day with realized price and price statistics.
SELECT r.plant_id, r.date, r.gen_revenue, g.gen_mw, g.gen_mw_max, p.lmp_min,
       CAST(r.gen_revenue AS DOUBLE) / NULLIF(CAST(g.gen_mw AS DOUBLE), 0) AS lmp_realized,
       p.lmp_max, p.basis
FROM (-- Daily credit-positive revenue per plant, from the latest workbook holding each day.
WITH rows_ AS (
    SELECT plant_id, source_file, received_at,
           CAST(strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, amount AS value
    FROM (SELECT * FROM revenue_intervals WHERE contains(source_file, '_rev')) revenue_intervals
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), per_book AS (
    SELECT plant_id, date, received_at, source_file, SUM(value) AS total
    FROM rows_ GROUP BY plant_id, date, received_at, source_file
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, date ORDER BY received_at DESC, source_file DESC) AS rn
    FROM per_book
)
SELECT plant_id, date, CAST(COALESCE(total, 0) AS DECIMAL(18,6)) AS gen_revenue
FROM ranked WHERE rn = 1
) r
LEFT JOIN (-- Daily summed and peak telemetered output per plant, from the latest workbook holding each day.
WITH rows_ AS (
    SELECT plant_id, source_file, received_at,
           CAST(strptime(interval_label, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, output_mw AS value
    FROM (SELECT * FROM generation_intervals WHERE contains(source_file, '_rev')) generation_intervals
    WHERE interval_label IS NOT NULL AND interval_label <> '(All)'
), per_book AS (
    SELECT plant_id, date, received_at, source_file, SUM(value) AS total, MAX(value) AS peak
    FROM rows_ GROUP BY plant_id, date, received_at, source_file
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, date ORDER BY received_at DESC, source_file DESC) AS rn
    FROM per_book
)
SELECT plant_id, date, CAST(COALESCE(total, 0) AS DECIMAL(18,6)) AS gen_mw, peak AS gen_mw_max
FROM ranked WHERE rn = 1
) g ON r.plant_id = g.plant_id AND r.date = g.date
LEFT JOIN (-- Daily node price extremes and mean basis (node minus hub where both are priced) per plant.
SELECT plant_id, date,
       MIN(node_lmp) AS lmp_min, MAX(node_lmp) AS lmp_max,
       CAST(SUM(node_lmp - hub_lmp) AS DOUBLE) / NULLIF(COUNT(node_lmp - hub_lmp), 0) AS basis
FROM (-- Node and hub price per plant and instant, from status-200 responses listing the plant's node;
-- each location and instant once, the latest response winning.
WITH ok AS (
    SELECT response_id, requested_at, location_ids, body FROM price_responses WHERE status_code = 200
), listed AS (
    SELECT DISTINCT response_id, requested_at, body, trim(unnest(string_split(location_ids, ','))) AS listed FROM ok
), paired AS (
    SELECT l.response_id, l.requested_at, l.body, p.plant_id, p.node_location, p.hub_location
    FROM listed l JOIN plants p ON l.listed = p.node_location
), parsed AS (
    SELECT *, from_json(body, '{"lmp":[{"location":"VARCHAR","date":"VARCHAR","timestamp":"VARCHAR","rt_lmp":"DECIMAL(18,6)"}]}').lmp AS lmp
    FROM paired
), recs AS (
    SELECT plant_id, node_location, hub_location, response_id, requested_at,
           generate_subscripts(lmp, 1) AS record_no, unnest(lmp) AS r
    FROM parsed
), roles AS (
    SELECT plant_id, response_id, requested_at, record_no,
           CASE WHEN r.location = node_location THEN 'node' WHEN r.location = hub_location THEN 'hub' END AS role,
           CAST(r.date AS DATE) AS date,
           CAST(r.timestamp AS TIMESTAMPTZ) AS instant_tz,
           r.rt_lmp AS rt_lmp
    FROM recs
), best AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY plant_id, role, instant_tz
                                     ORDER BY requested_at DESC, response_id DESC, record_no DESC) AS rn
        FROM roles WHERE role IS NOT NULL
    ) WHERE rn = 1
)
SELECT COALESCE(n.plant_id, h.plant_id) AS plant_id,
       COALESCE(n.instant_tz, h.instant_tz) AS instant_tz,
       COALESCE(n.date, h.date) AS date,
       n.date AS node_date, h.date AS hub_date,
       n.rt_lmp AS node_lmp, h.rt_lmp AS hub_lmp
FROM (SELECT * FROM best WHERE role = 'node') n
FULL OUTER JOIN (SELECT * FROM best WHERE role = 'hub') h
  ON n.plant_id = h.plant_id AND n.instant_tz = h.instant_tz
) h
GROUP BY plant_id, date
) p ON r.plant_id = p.plant_id AND r.date = p.date

)
SELECT * FROM b
UNION ALL
SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.plant_id = h.plant_id AND b.date = h.date)
