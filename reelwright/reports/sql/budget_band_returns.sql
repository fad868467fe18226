SELECT
    list_max([band FOR band IN [0, 1, 10, 50, 100, 200] IF band <= budget_musd]) AS band_from,
    belongs_to_collection IS NOT NULL AS is_franchise,
    count(*) AS film_count,
    avg(revenue_musd) AS mean_revenue_musd,
    sum(profit) AS total_profit_musd,
    sum(revenue_musd) / sum(budget_musd) AS pooled_roi,
    avg((revenue_musd >= budget_musd)::INTEGER) AS break_even_share
FROM {{films}} WHERE budget_musd > 0 AND revenue_musd IS NOT NULL GROUP BY 1, 2
