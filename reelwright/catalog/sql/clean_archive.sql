-- Every archive row with its flat and repaired values.
WITH records AS (SELECT * FROM movies)
SELECT * FROM {{clean_values}}
