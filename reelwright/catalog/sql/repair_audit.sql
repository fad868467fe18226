WITH cleaned AS {{clean_archive}},
findings(record_id, column_name, id, rule, old_text, old_number) AS (
    SELECT record_id, 'budget', id, 'zero', NULL::VARCHAR, 0::DOUBLE FROM cleaned WHERE budget = 0
    UNION SELECT record_id, 'revenue', id, 'zero', NULL, 0 FROM cleaned WHERE revenue = 0
    UNION SELECT record_id, 'runtime', id, 'zero', NULL, 0 FROM cleaned WHERE raw_runtime = 0
    UNION SELECT record_id, 'tagline', id, 'placeholder', raw_tagline, NULL FROM cleaned WHERE tagline IS NULL
    UNION SELECT record_id, 'overview', id, 'placeholder', raw_overview, NULL FROM cleaned WHERE overview IS NULL
    UNION SELECT record_id, 'vote_average', id, 'no_votes', NULL, raw_vote_average FROM cleaned WHERE vote_count = 0
    UNION SELECT record_id, 'release_date', id, 'bad_date', raw_release_date, NULL
    FROM cleaned WHERE release_date IS NULL
)
SELECT * FROM findings WHERE old_text IS NOT NULL OR old_number IS NOT NULL
