WITH lists AS (
    SELECT
        id AS movie_id,
        [e.name FOR e IN raw_genres] AS genres,
        [e.name FOR e IN raw_companies] AS production_companies,
        [e.name FOR e IN raw_countries] AS production_countries,
        [e.english_name FOR e IN raw_languages] AS spoken_languages,
        raw_origins AS origin_country
    FROM {{films}}
),
entries AS (
    SELECT movie_id, attribute, trim(unnest(names), ' ') AS name, generate_subscripts(names, 1) AS place
    FROM lists UNPIVOT (names FOR attribute IN (COLUMNS(* EXCLUDE (movie_id))))
)
SELECT movie_id, attribute, name, (min(place) - 1)::INTEGER AS first_position FROM entries WHERE name <> '' GROUP BY ALL
