WITH listings AS (
    SELECT trim(unnest(string_split(director, '|')), ' ') AS name, exact_revenue, vote_average FROM {{films}}
)
SELECT
    name AS director,
    row_number() OVER (ORDER BY sum(exact_revenue) DESC NULLS LAST, name)::INTEGER AS position,
    count(*) AS total_movies_directed,
    sum(exact_revenue)::DOUBLE AS total_revenue_musd,
    avg(vote_average) AS mean_rating
FROM listings WHERE name <> '' GROUP BY name QUALIFY position <= 10
