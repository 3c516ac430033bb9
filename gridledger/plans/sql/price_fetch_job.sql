-- Replies landed by two runs of up to three calls per planned request, each request ending with its first success.
WITH exchanges AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY start_date, end_date, location_ids ORDER BY exchange_id) AS attempt
    FROM price_exchanges
), calls AS (
    SELECT *, MIN(attempt) FILTER (status_code = 200) OVER (PARTITION BY start_date, end_date, location_ids) AS success
    FROM exchanges
)
SELECT p.plant_id, p.start_date, c.attempt, p.end_date, p.location_ids, CASE WHEN c.attempt <= 3 THEN 1 ELSE 2 END AS run,
       c.exchange_id, c.status_code,
       CASE WHEN c.status_code = 200 THEN json_array_length(c.body, '$.lmp') END AS records
FROM {{price_request_plan}} p
JOIN calls c ON c.start_date = p.start_date::VARCHAR AND c.end_date = p.end_date::VARCHAR AND c.location_ids = p.location_ids
WHERE c.attempt <= 6 AND c.attempt <= COALESCE(c.success, 6)
