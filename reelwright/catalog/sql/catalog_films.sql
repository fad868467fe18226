-- The catalogue's rows, with the derived values that the reports use.
SELECT
    *,
    year(release_date)::INTEGER AS release_year,
    revenue_musd::DECIMAL(24, 4) AS exact_revenue,
    revenue_musd - budget_musd AS profit,
    CASE WHEN budget_musd >= 10 THEN revenue_musd / budget_musd END AS roi
FROM {{catalog_build}}
