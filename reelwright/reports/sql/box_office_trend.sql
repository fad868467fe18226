WITH films AS {{films}},
years AS (SELECT unnest(generate_series(min(release_year), max(release_year)))::INTEGER AS release_year FROM films),
totals AS (
    SELECT release_year, count(id) AS film_count, coalesce(sum(exact_revenue), 0)::DOUBLE AS total_revenue_musd
    FROM years LEFT JOIN films USING (release_year) GROUP BY release_year
)
SELECT
    *,
    total_revenue_musd / nullif(lag(total_revenue_musd) OVER (ORDER BY release_year), 0) - 1 AS growth,
    avg(total_revenue_musd) OVER (ORDER BY release_year ROWS 4 PRECEDING) AS moving_mean_musd
FROM totals
