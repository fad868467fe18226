WITH fetches AS (
    SELECT id, fetched_at, title, status, budget, revenue FROM movies WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY record_id DESC) = 1
),
marked AS (
    SELECT
        *,
        (title, status, budget, revenue)
        IS DISTINCT FROM lag((title, status, budget, revenue)) OVER (PARTITION BY id ORDER BY fetched_at) AS changed
    FROM fetches
),
numbered AS (SELECT *, count_if(changed) OVER (PARTITION BY id ORDER BY fetched_at)::INTEGER AS version FROM marked)
SELECT
    id, version, title, status, budget, revenue,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS fetches
FROM numbered GROUP BY id, version, title, status, budget, revenue
