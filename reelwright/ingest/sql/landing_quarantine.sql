SELECT
    line_id,
    file_name,
    CASE
        WHEN coalesce(trim(line, e' \t\r\n'), '') = '' THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN try_cast((doc -> 'status_code')::VARCHAR AS DOUBLE) = 34 THEN 'not_found'
        WHEN (doc -> 'success')::VARCHAR = 'false' THEN 'error'
        WHEN len(json_keys(doc)) = 0 THEN 'empty'
        WHEN id IS NULL THEN 'no_id'
        WHEN list_count([budget, revenue, vote_count, runtime, popularity, vote_average]) < list_count(
            json_extract_string(doc, ['budget', 'revenue', 'vote_count', 'runtime', 'popularity', 'vote_average'])
        ) THEN 'mistyped'
        ELSE 'accepted'
    END AS verdict,
    CASE WHEN verdict IN ('mistyped', 'accepted') THEN id END AS movie_id
FROM {{line_records}}
