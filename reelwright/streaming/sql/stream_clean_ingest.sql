WITH records AS (SELECT * FROM {{line_records}} WHERE id IS NOT NULL AND title IS NOT NULL AND status = 'Released')
SELECT line_id, id, title, tagline, release_date, genres, director, cast_size, budget_musd, revenue_musd, vote_average
FROM {{clean_values}}
