WITH candidates AS {{films}}
SELECT
    search_id, id, row_number() OVER (PARTITION BY search_id ORDER BY vote_average DESC NULLS LAST, id) AS position,
    title, vote_average
FROM {{search_matches}}
