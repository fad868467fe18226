SELECT
    id,
    revenue_musd,
    rank() OVER richest AS revenue_rank,
    cume_dist() OVER richest AS film_share,
    sum(revenue_musd) OVER richest / sum(revenue_musd) OVER () AS revenue_share
FROM {{films}} WHERE revenue_musd > 0
WINDOW richest AS (ORDER BY revenue_musd DESC)
