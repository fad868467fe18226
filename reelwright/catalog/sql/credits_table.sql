WITH films AS {{films}}
SELECT
    f.id AS movie_id, 'cast' AS kind, (n - 1)::INTEGER AS list_position, e.id AS person_id, e.name, e.credit_id,
    e.character AS role, e.order AS billing
FROM films AS f, unnest(f.credits.cast) WITH ORDINALITY AS t(e, n) WHERE e IS NOT NULL
UNION ALL
SELECT f.id, 'crew', (n - 1)::INTEGER, e.id, e.name, e.credit_id, e.job, NULL
FROM films AS f, unnest(f.credits.crew) WITH ORDINALITY AS t(e, n) WHERE e IS NOT NULL
