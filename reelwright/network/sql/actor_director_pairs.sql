SELECT
    actor_id, director_id, count(*) AS film_count, sum(exact_revenue)::DOUBLE AS total_revenue_musd,
    avg(vote_average) AS mean_rating
FROM (
    SELECT *, unnest(director_ids) AS director_id
    FROM (SELECT unnest(actor_ids) AS actor_id, director_ids, exact_revenue, vote_average FROM {{films}})
)
WHERE actor_id <> director_id
GROUP BY ALL HAVING film_count >= 2
