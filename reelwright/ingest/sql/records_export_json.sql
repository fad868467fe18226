SELECT DISTINCT
    record_id, id, title, original_title, tagline, overview, budget, popularity,
    belongs_to_collection.name AS collection_name, len(genres)::INTEGER AS genre_count,
    len(credits.cast)::INTEGER AS cast_count, len(credits.crew)::INTEGER AS crew_count
FROM movies WHERE list_count(list_value(unpack(COLUMNS(*)::VARCHAR))) > 2
