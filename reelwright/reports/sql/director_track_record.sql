WITH directed AS (
    SELECT unnest(director_ids) AS director_id, id, release_date, revenue_musd, vote_average
    FROM {{films}} WHERE release_date IS NOT NULL
)
SELECT
    director_id, id, release_date, revenue_musd,
    count(*) OVER earlier AS prior_films,
    avg(revenue_musd) OVER earlier AS prior_mean_revenue_musd,
    avg(vote_average) OVER earlier AS prior_mean_rating
FROM directed
WINDOW earlier AS (
    PARTITION BY director_id ORDER BY release_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
