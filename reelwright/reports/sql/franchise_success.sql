SELECT
    belongs_to_collection,
    row_number() OVER (ORDER BY sum(exact_revenue) DESC NULLS LAST, belongs_to_collection) AS position,
    count(*) AS count_movies,
    sum(budget_musd) AS total_budget_musd,
    avg(budget_musd) AS mean_budget_musd,
    sum(revenue_musd) AS total_revenue_musd,
    avg(revenue_musd) AS mean_revenue_musd,
    avg(vote_average) AS mean_rating
FROM {{films}} WHERE belongs_to_collection IS NOT NULL GROUP BY belongs_to_collection
