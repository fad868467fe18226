-- Every archive row with its number of values, and its place among the records of its id.
WITH counted AS (
    SELECT *, (list_count(list_value(unpack(COLUMNS(*)::VARCHAR))) - 2)::INTEGER AS value_count
    FROM {{repaired_records}}
)
SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) AS recency FROM counted
