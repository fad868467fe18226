WITH films AS {{films}},
film_genres AS {{film_genres}},
members AS (
    SELECT 'genre_decade' AS level, genre, decade, revenue_musd, vote_average FROM film_genres
    UNION ALL SELECT 'genre', genre, NULL, revenue_musd, vote_average FROM film_genres
    UNION ALL SELECT 'decade', NULL, decade, revenue_musd, vote_average FROM films
    UNION ALL SELECT 'all', NULL, NULL, revenue_musd, vote_average FROM films
)
SELECT
    level, genre, decade, count(*) AS film_count, sum(revenue_musd) AS total_revenue_musd,
    avg(vote_average) AS mean_rating
FROM members GROUP BY ALL
