-- Over the table of answers: each request meets its film's script, and an answer after ten seconds is none.
WITH fetch_attempts AS (
    SELECT request_id, attempt, CASE WHEN coalesce(delay_ms, 0) <= 10000 THEN http_status END AS http_status, body
    FROM (SELECT *, unnest(range(6))::INTEGER AS attempt FROM fetch_requests WHERE movie_id IS NOT NULL)
    LEFT JOIN service_answers USING (movie_id, attempt)
)
SELECT * FROM {{fetch_and_land}}
