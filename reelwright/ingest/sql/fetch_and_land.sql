SELECT
    r.request_id,
    r.movie_id,
    coalesce(any_value(d.outcome), CASE WHEN max(a.attempt) = 5 THEN 'failed' ELSE 'pending' END) AS outcome,
    count(DISTINCT a.attempt)::INTEGER AS attempts,
    any_value(d.doc ->> 'title') FILTER (d.outcome = 'landed' AND json_type(d.doc, 'title') = 'VARCHAR') AS title
FROM fetch_requests AS r
LEFT JOIN {{deciding_attempts}} AS d ON d.request_id = r.request_id
LEFT JOIN fetch_attempts AS a ON a.request_id = r.request_id AND a.attempt BETWEEN 0 AND coalesce(d.attempt, 5)
GROUP BY r.request_id, r.movie_id
