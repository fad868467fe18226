WITH members AS (SELECT genre, decade, id, unnest(list_append(person_ids, NULL)) AS person_id FROM {{film_genres}})
SELECT genre, decade, count(DISTINCT id) AS film_count, count(DISTINCT person_id) AS people
FROM members WHERE decade IS NOT NULL GROUP BY GROUPING SETS ((genre, decade), (genre))
