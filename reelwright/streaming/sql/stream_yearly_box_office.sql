SELECT release_year, count(*) AS film_count, sum(exact_revenue)::DOUBLE AS total_revenue_musd
FROM {{films}} GROUP BY release_year
