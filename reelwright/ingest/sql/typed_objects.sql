-- The rows of `objects`, with the record values that the jobs use read from `doc`. A wrongly typed one is null.
WITH literals AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(v::VARCHAR, '-?\d+') THEN try_cast(v::VARCHAR AS BIGINT) END
            FOR v IN json_extract(doc, ['id', 'budget', 'revenue', 'vote_count', 'runtime'])
        ] AS integers,
        [
            CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE END
            FOR v IN json_extract(doc, ['vote_average', 'popularity'])
        ] AS fractions
    FROM objects
)
SELECT
    * EXCLUDE (integers, fractions),
    integers[1] AS id, integers[2] AS budget, integers[3] AS revenue, integers[4] AS vote_count,
    try_cast(integers[5] AS INTEGER) AS runtime, fractions[1] AS vote_average, fractions[2] AS popularity,
    unnest(json_transform(doc, '{
        "title": "VARCHAR", "status": "VARCHAR", "tagline": "VARCHAR", "overview": "VARCHAR", "release_date": "VARCHAR",
        "original_language": "VARCHAR", "poster_path": "VARCHAR", "backdrop_path": "VARCHAR",
        "belongs_to_collection": {"id": "BIGINT", "name": "VARCHAR"},
        "genres": [{"name": "VARCHAR"}], "origin_country": ["VARCHAR"],
        "spoken_languages": [{"english_name": "VARCHAR"}],
        "production_companies": [{"name": "VARCHAR"}], "production_countries": [{"name": "VARCHAR"}],
        "credits": {"cast": [{"name": "VARCHAR"}], "crew": [{"name": "VARCHAR", "job": "VARCHAR"}]}
    }'))
FROM literals
