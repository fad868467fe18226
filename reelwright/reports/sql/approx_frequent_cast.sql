SELECT person_id, count(*) AS appearances, (sum(count(*)) OVER ())::BIGINT AS total_appearances
FROM (SELECT unnest(actor_ids) AS person_id FROM {{films}})
GROUP BY person_id QUALIFY appearances * 10000 >= total_appearances
