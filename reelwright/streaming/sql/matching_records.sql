-- Every archive record that could raise an alert. Which of a film's matching records does is left open.
WITH candidates AS (SELECT * FROM {{clean_archive}} WHERE id IS NOT NULL AND title IS NOT NULL AND status = 'Released')
SELECT DISTINCT search_id, id, record_id FROM {{search_matches}}
