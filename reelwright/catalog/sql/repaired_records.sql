SELECT
    fetched_at, record_id, id, title, tagline, release_date, genres, belongs_to_collection, original_language,
    budget_musd, revenue_musd, production_companies, production_countries, vote_count::DOUBLE AS vote_count,
    vote_average, popularity, runtime::DOUBLE AS runtime, overview, spoken_languages, poster_path, "cast", cast_size,
    director, crew_size, backdrop_path, origin_country, status
FROM {{clean_archive}}
