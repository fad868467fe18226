-- Each film once per distinct genre.
SELECT
    unnest(genre_set) AS genre, id, title, release_year, decade, budget_musd, revenue_musd, roi,
    vote_average, person_ids
FROM {{films}}
