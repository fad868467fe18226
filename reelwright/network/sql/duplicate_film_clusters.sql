WITH RECURSIVE films AS (
    SELECT
        id, vote_count, release_date, nullif(trim(imdb_id, ' '), '') AS other_key,
        nullif(lower(trim(title, ' ')), '') AS title_key
    FROM {{films}}
),
links AS (
    SELECT a.id, b.id AS other FROM films AS a JOIN films AS b USING (other_key)
    UNION
    SELECT a.id, b.id FROM films AS a JOIN films AS b USING (title_key, release_date)
),
reach AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT
    reach.id, min(other) AS cluster_id, count(*) AS cluster_size,
    first(other ORDER BY vote_count DESC NULLS LAST, other) AS keep_id
FROM reach JOIN films ON films.id = reach.other
GROUP BY reach.id HAVING cluster_size >= 2
