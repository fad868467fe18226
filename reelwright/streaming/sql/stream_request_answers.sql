SELECT r.request_id, r.movie_id, a.attempt IS NOT NULL AS answered, a.attempt, a.started_at AS answered_at
FROM fetch_requests AS r
LEFT JOIN fetch_attempts AS a ON a.request_id = r.request_id AND a.http_status < 400
    AND a.started_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 60 SECONDS
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY a.started_at, a.attempt) = 1
