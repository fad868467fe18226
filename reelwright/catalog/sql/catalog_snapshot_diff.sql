WITH latest_then AS (
    SELECT * FROM {{clean_archive}} WHERE id IS NOT NULL AND fetched_at < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
),
films_then AS (SELECT * FROM latest_then WHERE title IS NOT NULL AND status = 'Released')
SELECT
    coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.title AS old_title, n.title AS new_title,
    o.budget_musd AS old_budget_musd, n.budget_musd AS new_budget_musd,
    o.revenue_musd AS old_revenue_musd, n.revenue_musd AS new_revenue_musd
FROM films_then AS o FULL JOIN {{films}} AS n ON o.id = n.id
WHERE (o.title, o.budget_musd, o.revenue_musd) IS DISTINCT FROM (n.title, n.budget_musd, n.revenue_musd)
