WITH latest AS (SELECT DISTINCT * FROM {{counted_records}} WHERE recency = 1),
identified AS (SELECT * FROM latest WHERE id IS NOT NULL AND title IS NOT NULL),
stages(step, stage, rows_kept) AS (
    SELECT 1, 'raw', count(*) FROM movies
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM latest
    UNION ALL SELECT 3, 'identified', count(*) FROM identified
    UNION ALL SELECT 4, 'dense', count(*) FROM identified WHERE value_count >= 10
    UNION ALL SELECT 5, 'released', count(*) FROM identified WHERE value_count >= 10 AND status = 'Released'
)
SELECT *, coalesce(lag(rows_kept) OVER (ORDER BY step) - rows_kept, 0) AS rows_removed FROM stages
