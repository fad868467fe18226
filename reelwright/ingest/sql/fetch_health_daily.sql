SELECT
    started_at::DATE AS fetch_day,
    count(*) AS attempts,
    count(DISTINCT request_id) AS requests,
    count(*) FILTER (attempt > 0) AS retries,
    count(*) FILTER (error_kind = 'timeout') AS timeouts,
    count(*) FILTER (http_status >= 400) AS http_errors,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_elapsed_ms
FROM {{distinct_attempts}} GROUP BY fetch_day
