-- Every row of `records` with its flat and repaired values. Raw columns that are replaced start with raw_.
SELECT
    * EXCLUDE (
        genres, belongs_to_collection, production_companies, production_countries, spoken_languages,
        origin_country, release_date, runtime, vote_average, tagline, overview
    ),
    genres AS raw_genres,
    production_companies AS raw_companies,
    production_countries AS raw_countries,
    spoken_languages AS raw_languages,
    origin_country AS raw_origins,
    release_date AS raw_release_date,
    runtime AS raw_runtime,
    vote_average AS raw_vote_average,
    tagline AS raw_tagline,
    overview AS raw_overview,
    belongs_to_collection.id AS collection_id,
    belongs_to_collection.name AS belongs_to_collection,
    list_aggregate([coalesce(e.name, '') FOR e IN genres], 'string_agg', '|') AS genres,
    list_aggregate([coalesce(e.name, '') FOR e IN production_companies], 'string_agg', '|') AS production_companies,
    list_aggregate([coalesce(e.english_name, '') FOR e IN spoken_languages], 'string_agg', '|') AS spoken_languages,
    list_aggregate([coalesce(e.name, '') FOR e IN credits.cast], 'string_agg', '|') AS "cast",
    CASE WHEN len(credits.crew) > 0 THEN coalesce(
        list_aggregate([coalesce(e.name, '') FOR e IN credits.crew IF e.job = 'Director'], 'string_agg', '|'), ''
    ) END AS director,
    CASE WHEN len(production_countries) > 0 THEN coalesce(
        list_aggregate([e.name FOR e IN production_countries], 'string_agg', '|'), ''
    ) END AS production_countries,
    CASE WHEN len(origin_country) > 0 THEN coalesce(list_aggregate(origin_country, 'string_agg', '|'), '')
    END AS origin_country,
    coalesce(len(credits.cast), 0)::INTEGER AS cast_size,
    coalesce(len(credits.crew), 0)::INTEGER AS crew_size,
    CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') AND release_date >= '0001'
        THEN try_cast(release_date AS DATE) END AS release_date,
    (sign(budget) * ((abs(nullif(budget, 0)::HUGEINT) + 50) // 100))::DOUBLE / 10000 AS budget_musd,
    (sign(revenue) * ((abs(nullif(revenue, 0)::HUGEINT) + 50) // 100))::DOUBLE / 10000 AS revenue_musd,
    nullif(runtime, 0) AS runtime,
    CASE WHEN vote_count IS DISTINCT FROM 0 THEN vote_average END AS vote_average,
    CASE WHEN lower(trim(tagline, ' ')) NOT IN ('', 'no tagline', 'no overview', 'no data') THEN tagline END AS tagline,
    CASE WHEN lower(trim(overview, ' ')) NOT IN ('', 'no tagline', 'no overview', 'no data')
        THEN overview END AS overview
FROM records
