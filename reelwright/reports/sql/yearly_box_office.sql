SELECT release_year, sum(revenue_musd) AS total_revenue_musd
FROM {{films}} GROUP BY release_year ORDER BY release_year NULLS FIRST
