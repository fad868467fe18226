SELECT * EXCLUDE (budget), count(*) AS copies FROM {{typed_sheets}} WHERE title IS NOT NULL GROUP BY ALL
