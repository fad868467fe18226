SELECT
    line_id, doc IS NOT NULL AS parsed, id, title, release_date, status, budget, revenue, runtime, vote_count,
    vote_average, popularity, belongs_to_collection.name AS collection_name, len(genres)::INTEGER AS genre_count,
    len(credits.cast)::INTEGER AS cast_count, len(credits.crew)::INTEGER AS crew_count,
    credits.cast[1].name AS first_cast_name
FROM {{line_records}} WHERE regexp_matches(line, '[^\x09-\x0D\x85\p{Z}]')
