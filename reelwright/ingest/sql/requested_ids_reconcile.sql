WITH mentions AS (
    SELECT movie_id, request_id, requested_at FROM fetch_requests
    UNION ALL BY NAME
    SELECT id AS movie_id, record_id, fetched_at FROM movies
)
SELECT
    movie_id,
    CASE WHEN count(record_id) = 0 THEN 'missing' WHEN count(request_id) = 0 THEN 'unrequested'
        ELSE 'found' END AS state,
    count(request_id) AS requests,
    count(DISTINCT record_id) AS records,
    max(requested_at) AS last_requested_at,
    max(fetched_at) AS last_fetched_at
FROM mentions WHERE movie_id IS NOT NULL GROUP BY movie_id
