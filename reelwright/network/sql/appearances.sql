-- Each film's distinct actors, with the size of its cast and the number of the actor's films.
SELECT *, count(*) OVER (PARTITION BY person_id) AS film_count
FROM (SELECT id, len(actor_ids) AS actors, unnest(actor_ids) AS person_id FROM {{films}})
