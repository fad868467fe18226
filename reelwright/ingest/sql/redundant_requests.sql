SELECT
    r.request_id, r.movie_id, m.record_id, m.fetched_at,
    coalesce(m.fetched_at > r.requested_at - INTERVAL 24 HOURS, false) AS redundant
FROM fetch_requests AS r
ASOF LEFT JOIN (SELECT id, fetched_at, max(record_id) AS record_id FROM movies GROUP BY ALL) AS m
    ON m.id = r.movie_id AND r.requested_at >= m.fetched_at
