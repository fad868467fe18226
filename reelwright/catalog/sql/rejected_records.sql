SELECT DISTINCT
    record_id,
    id,
    CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN recency > 1 THEN 'superseded'
        WHEN title IS NULL THEN 'no_title'
        WHEN value_count < 10 THEN 'sparse'
        WHEN status IS DISTINCT FROM 'Released' THEN 'not_released'
    END AS reason,
    value_count
FROM {{counted_records}}
WHERE reason IS NOT NULL
