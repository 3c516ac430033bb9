-- Attempts, failures and outcome per price request (date range and sorted location set).
WITH r AS (
    SELECT *, array_to_string(list_sort(list_transform(string_split(location_ids, ','), lambda x: trim(x))), ',') AS location_set
    FROM price_responses
)
SELECT location_set, CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
       COUNT(*) AS attempts, COUNT(CASE WHEN status_code <> 200 THEN 1 END) AS failures,
       bool_or(status_code = 200) AS succeeded, MIN(requested_at) AS first_at, MAX(requested_at) AS last_at,
       arg_max(status_code, (requested_at, response_id)) AS last_status
FROM r GROUP BY location_set, CAST(start_date AS DATE), CAST(end_date AS DATE)
