WITH failures AS (
    SELECT *, coalesce(started_at > lag(started_at) OVER (ORDER BY started_at) + INTERVAL 60 SECONDS, true) AS opens
    FROM {{distinct_attempts}} WHERE http_status IS NULL OR http_status >= 500
)
SELECT
    min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS attempts,
    count(DISTINCT request_id) AS requests
FROM (SELECT *, sum(opens::INTEGER) OVER (ORDER BY started_at) AS run FROM failures)
GROUP BY run HAVING attempts >= 5
