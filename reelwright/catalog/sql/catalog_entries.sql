-- The catalogue of `records`, which hold one row per id.
WITH entries AS (
    SELECT
        id, title, tagline, release_date, genres, belongs_to_collection, original_language, budget_musd, revenue_musd,
        production_companies, production_countries, vote_count::DOUBLE AS vote_count, vote_average, popularity,
        runtime::DOUBLE AS runtime, overview, spoken_languages, poster_path, "cast", cast_size, director, crew_size,
        backdrop_path, origin_country
    FROM {{clean_values}}
    WHERE title IS NOT NULL AND status = 'Released'
)
SELECT * FROM entries WHERE list_count(list_value(unpack(COLUMNS(*)::VARCHAR))) >= 9
