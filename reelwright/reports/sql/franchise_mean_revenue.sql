SELECT
    CASE WHEN belongs_to_collection IS NULL THEN 'Standalone' ELSE 'Franchise' END AS is_franchise,
    avg(revenue_musd) AS avg_revenue
FROM {{films}} GROUP BY 1
