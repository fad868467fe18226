WITH texts AS (
    SELECT
        backdrop_path, homepage, imdb_id, original_language, original_title, overview, poster_path, release_date,
        status, tagline, title, adult::VARCHAR AS adult, video::VARCHAR AS video
    FROM movies
),
integers AS (SELECT budget, id, revenue, runtime::BIGINT AS runtime, vote_count FROM movies),
fractions AS (SELECT popularity, vote_average FROM movies),
nested AS (
    SELECT
        len(COLUMNS('^(genres|origin_country|production_companies|production_countries|spoken_languages)$')),
        CASE WHEN belongs_to_collection IS NOT NULL THEN 1::BIGINT END AS belongs_to_collection,
        CASE WHEN credits IS NOT NULL THEN 1::BIGINT END AS credits
    FROM movies
),
profiles(column_name, row_count, filled, empty_count, distinct_count) AS (
    SELECT name, count(*), count(v), count(*) FILTER (v = ''), count(DISTINCT v)
    FROM texts UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*))) GROUP BY name
    UNION ALL SELECT name, count(*), count(v), count(*) FILTER (v = 0), count(DISTINCT v)
    FROM integers UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*))) GROUP BY name
    UNION ALL SELECT name, count(*), count(v), count(*) FILTER (v = 0), count(DISTINCT v)
    FROM fractions UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*))) GROUP BY name
    UNION ALL SELECT name, count(*), count(v), count(*) FILTER (v = 0), NULL
    FROM nested UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*))) GROUP BY name
)
SELECT
    column_name, coalesce(row_count, 0) AS row_count, coalesce(row_count - filled, 0) AS null_count,
    coalesce(empty_count, 0) AS empty_count,
    CASE WHEN NOT regexp_matches(column_type, 'STRUCT|\[') THEN coalesce(distinct_count, 0) END AS distinct_count
FROM (DESCRIBE SELECT * EXCLUDE (record_id, fetched_at) FROM movies) LEFT JOIN profiles USING (column_name)
