WITH entries AS (
    SELECT c.*, f.release_year, count(c.name) OVER (PARTITION BY c.person_id, c.name) AS uses
    FROM {{credits_table}} AS c JOIN {{films}} AS f ON f.id = c.movie_id
    WHERE c.person_id IS NOT NULL
)
SELECT
    person_id,
    first(name ORDER BY uses DESC, name) AS name,
    count(DISTINCT movie_id) FILTER (kind = 'cast') AS cast_films,
    count(DISTINCT movie_id) FILTER (kind = 'crew') AS crew_films,
    count(DISTINCT movie_id) FILTER (kind = 'crew' AND role = 'Director') AS directed_films,
    min(release_year) AS first_year,
    max(release_year) AS last_year
FROM entries GROUP BY person_id
