-- The current films, with every value that a report uses.
WITH records AS (SELECT * FROM {{latest_records}} WHERE title IS NOT NULL AND status = 'Released')
SELECT
    *,
    year(release_date)::INTEGER AS release_year,
    (year(release_date) // 10 * 10)::INTEGER AS decade,
    revenue_musd::DECIMAL(24, 4) AS exact_revenue,
    revenue_musd - budget_musd AS profit,
    CASE WHEN budget_musd >= 10 THEN revenue_musd / budget_musd END AS roi,
    list_distinct([trim(g, ' ') FOR g IN string_split(coalesce(genres, ''), '|') IF trim(g, ' ') <> '']) AS genre_set,
    list_distinct([e.id FOR e IN credits.cast]) AS actor_ids,
    list_distinct([e.id FOR e IN credits.crew IF e.job = 'Director']) AS director_ids,
    list_distinct(list_concat([e.id FOR e IN credits.cast], [e.id FOR e IN credits.crew])) AS person_ids
FROM {{clean_values}}
