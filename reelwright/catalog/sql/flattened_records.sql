SELECT
    record_id, fetched_at, backdrop_path, belongs_to_collection, budget::DOUBLE AS budget, genres, id, origin_country,
    original_language, raw_overview AS overview, popularity, poster_path, production_companies, production_countries,
    release_date, revenue::DOUBLE AS revenue, raw_runtime::DOUBLE AS runtime, spoken_languages, status,
    raw_tagline AS tagline, title, raw_vote_average AS vote_average, vote_count::DOUBLE AS vote_count,
    "cast", cast_size, director, crew_size
FROM {{clean_archive}}
