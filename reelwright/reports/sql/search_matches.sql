-- Each row of `candidates` with every saved search that it matches.
SELECT s.search_id, c.id, c.record_id, c.title, c.vote_average
FROM candidates AS c, saved_searches AS s
WHERE contains(lower(coalesce(c."cast", '')), lower(coalesce(s.cast_text, '')))
    AND contains(lower(coalesce(c.director, '')), lower(coalesce(s.director_text, '')))
    AND coalesce(list_bool_or([contains(coalesce(c.genres, ''), g) FOR g IN s.any_genres IF g <> '']), true)
    AND coalesce(list_bool_and([contains(coalesce(c.genres, ''), g) FOR g IN s.all_genres IF g <> '']), true)
