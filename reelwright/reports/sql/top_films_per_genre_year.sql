SELECT
    genre, release_year,
    row_number() OVER (PARTITION BY genre, release_year ORDER BY revenue_musd DESC, id)::INTEGER AS position,
    id, title, revenue_musd,
    count(*) OVER (PARTITION BY genre, release_year) AS contenders
FROM {{film_genres}} WHERE revenue_musd IS NOT NULL AND release_year IS NOT NULL
QUALIFY position <= 3
