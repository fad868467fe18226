-- Each request's first attempt that brought a JSON object, with its outcome.
WITH answers AS (
    SELECT request_id, attempt, CASE WHEN json_valid(body)
        AND ltrim(body, e' \t\r\n') LIKE '{%' THEN body::JSON END AS doc
    FROM fetch_attempts WHERE attempt BETWEEN 0 AND 5 AND http_status < 400
)
SELECT
    *,
    CASE
        WHEN try_cast((doc -> 'status_code')::VARCHAR AS DOUBLE) = 34 THEN 'not_found'
        WHEN len(json_keys(doc)) = 0 THEN 'empty'
        ELSE 'landed'
    END AS outcome
FROM answers WHERE doc IS NOT NULL AND request_id IN (SELECT request_id FROM fetch_requests)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
