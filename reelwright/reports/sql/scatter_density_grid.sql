WITH films AS {{films}},
points(chart, x, y, x_cell, y_cell) AS (
    SELECT 'revenue_budget', budget_musd, revenue_musd, floor(budget_musd / 5), floor(revenue_musd / 25) FROM films
    UNION ALL
    SELECT 'popularity_rating', vote_average, popularity, floor(vote_average / 0.25), floor(popularity / 2) FROM films
)
SELECT
    chart, x_cell::BIGINT AS x_cell, y_cell::BIGINT AS y_cell, count(*) AS film_count, avg(x) AS mean_x,
    avg(y) AS mean_y
FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2, 3
