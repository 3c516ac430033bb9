-- Node and hub price per plant and instant, from status-200 responses listing the plant's node;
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
