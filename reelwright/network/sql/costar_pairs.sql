WITH appearances AS {{appearances}}
SELECT
    a.person_id AS actor_a, b.person_id AS actor_b, count(*) AS shared_films,
    shared_films / (a.film_count + b.film_count - shared_films) AS overlap
FROM appearances AS a JOIN appearances AS b ON a.id = b.id AND a.person_id < b.person_id
GROUP BY actor_a, actor_b, a.film_count, b.film_count HAVING shared_films >= 3
