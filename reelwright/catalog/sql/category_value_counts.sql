WITH texts AS (
    SELECT
        belongs_to_collection, genres, production_countries, production_companies, spoken_languages, origin_country,
        "cast", cast_size::VARCHAR AS cast_size, director, crew_size::VARCHAR AS crew_size
    FROM {{clean_archive}}
)
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS FIRST)::INTEGER AS position,
    value,
    count(*) AS row_count
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
QUALIFY position <= 20
