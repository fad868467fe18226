SELECT
    time_bucket(INTERVAL 15 MINUTES, started_at) - quarters_back * INTERVAL 15 MINUTES AS window_start,
    count(*) AS attempts,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failures,
    failures / attempts AS failure_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM {{distinct_attempts}})
GROUP BY window_start
