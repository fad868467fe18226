WITH held AS (SELECT id, title, status, fetched_at, vote_count, revenue FROM {{latest_records}}),
candidates AS (
    SELECT *, NULL AS line_id FROM held
    UNION ALL
    SELECT id, title, status, fetched_at, vote_count, revenue, line_id FROM {{line_records}} WHERE id IS NOT NULL
),
merged AS (
    SELECT
        *,
        coalesce(title IS NOT NULL AND status = 'Released', false) AS is_listed,
        id IN (SELECT id FROM held WHERE title IS NOT NULL AND status = 'Released') AS was_listed
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, line_id DESC NULLS LAST) = 1
)
SELECT
    id,
    CASE
        WHEN NOT was_listed THEN 'insert' WHEN NOT is_listed THEN 'delete' WHEN line_id IS NULL THEN 'keep'
            ELSE 'update'
    END AS action,
    title, fetched_at, vote_count,
    round(nullif(revenue, 0) / 100) / 10000 AS revenue_musd
FROM merged WHERE is_listed OR was_listed
