WITH appearances AS (SELECT * FROM {{appearances}} WHERE actors >= 3)
SELECT
    a.id AS id_a, b.id AS id_b, count(*)::INTEGER AS shared_actors,
    shared_actors / (a.actors + b.actors - shared_actors) AS similarity
FROM appearances AS a JOIN appearances AS b ON a.person_id = b.person_id AND a.id < b.id
GROUP BY id_a, id_b, a.actors, b.actors HAVING similarity >= 0.5
