SELECT
    id, row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id) AS position,
    title, genres, vote_average, revenue_musd
FROM {{films}}
WHERE (contains(genres, 'Science Fiction') OR contains(genres, 'Sci-Fi'))
    AND contains(genres, 'Action') AND contains(lower("cast"), 'dorvath kelzimor')
