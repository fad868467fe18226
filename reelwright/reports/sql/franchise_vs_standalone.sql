-- The exact median. The job's sketch gives the same one while a group has fewer than 25,000 values.
SELECT
    belongs_to_collection IS NOT NULL AS is_franchise,
    avg(revenue_musd) AS mean_revenue,
    list(roi ORDER BY roi NULLS LAST)[(count(roi) + 1) // 2] AS median_roi,
    avg(budget_musd) AS mean_budget,
    avg(popularity) AS mean_popularity,
    avg(vote_average) AS mean_rating
FROM {{films}} GROUP BY is_franchise
