WITH settled AS (
    SELECT * FROM {{fetch_and_land}} JOIN (SELECT request_id, requested_at FROM fetch_requests) USING (request_id)
)
SELECT
    movie_id,
    last(outcome ORDER BY requested_at, request_id) AS last_outcome,
    max(requested_at) AS last_requested_at,
    count(*) FILTER (outcome IN ('empty', 'failed', 'pending')) AS open_requests,
    bool_or(outcome = 'landed') AS landed_before
FROM settled WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING last_outcome IN ('empty', 'failed', 'pending')
