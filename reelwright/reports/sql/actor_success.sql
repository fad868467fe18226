WITH appearances AS (
    SELECT movie_id, person_id, max(name) AS name, bool_or(billing = 0) AS leads
    FROM {{credits_table}} WHERE kind = 'cast' AND person_id IS NOT NULL GROUP BY ALL
)
SELECT
    person_id,
    row_number() OVER (ORDER BY sum(exact_revenue) DESC NULLS LAST, person_id)::INTEGER AS position,
    max(name) AS name,
    count(*) AS film_count,
    count(*) FILTER (leads) AS lead_count,
    sum(revenue_musd) AS total_revenue_musd,
    avg(vote_average) AS mean_rating
FROM appearances JOIN {{films}} AS f ON f.id = movie_id
GROUP BY person_id QUALIFY position <= 100
