-- Every lmp record of every status-200 body, with its response and 1-based position.
WITH parsed AS (
    SELECT response_id, requested_at,
           from_json(body, '{"lmp":[{"location":"VARCHAR","date":"VARCHAR","timestamp":"VARCHAR","rt_lmp":"DECIMAL(18,6)"}]}').lmp AS lmp
    FROM price_responses WHERE status_code = 200
), recs AS (
    SELECT response_id, requested_at, generate_subscripts(lmp, 1) AS record_no, unnest(lmp) AS r FROM parsed
)
SELECT response_id, requested_at, CAST(record_no AS INTEGER) AS record_no, r.location AS location,
       CAST(r.date AS DATE) AS date, r.timestamp AS ts_text, CAST(r.timestamp AS TIMESTAMPTZ) AS instant_tz,
       r.rt_lmp AS rt_lmp
FROM recs
