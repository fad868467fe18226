-- The ten best and worst lists of `films`.
WITH entries(ranking, direction, metric_value) AS (
    SELECT 'highest_revenue', -1, revenue_musd + 0, * FROM films
    UNION ALL SELECT 'highest_budget', -1, budget_musd, * FROM films
    UNION ALL SELECT 'highest_profit', -1, profit, * FROM films
    UNION ALL SELECT 'lowest_profit', 1, profit, * FROM films
    UNION ALL SELECT 'highest_roi', -1, roi, * FROM films WHERE budget_musd >= 10
    UNION ALL SELECT 'lowest_roi', 1, roi, * FROM films WHERE budget_musd >= 10
    UNION ALL SELECT 'most_voted', -1, vote_count, * FROM films
    UNION ALL SELECT 'highest_rated', -1, vote_average, * FROM films WHERE vote_count >= 10
    UNION ALL SELECT 'lowest_rated', 1, vote_average, * FROM films WHERE vote_count >= 10
    UNION ALL SELECT 'most_popular', -1, popularity, * FROM films
)
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY direction * metric_value NULLS LAST, id)::INTEGER AS position,
    id, title, metric_value, budget_musd, revenue_musd
FROM entries QUALIFY position <= 10
