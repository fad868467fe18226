SELECT
    genre,
    count(*) AS film_count,
    CASE WHEN film_count >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN slope IS NOT NULL THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN slope IS NOT NULL AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT unnest(list_append(genre_set, NULL)) AS genre, ln(budget_musd) AS x, ln(revenue_musd) AS y
    FROM {{films}} WHERE budget_musd >= 0.01 AND revenue_musd >= 0.01
)
GROUP BY genre
