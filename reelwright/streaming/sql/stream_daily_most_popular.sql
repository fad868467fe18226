WITH peaks AS (
    SELECT fetched_at::DATE AS fetch_day, id, max(popularity) AS peak_popularity, count(DISTINCT record_id) AS fetches
    FROM movies
    WHERE id IS NOT NULL AND title IS NOT NULL AND popularity IS NOT NULL AND status = 'Released'
    GROUP BY ALL
)
SELECT
    fetch_day, row_number() OVER (PARTITION BY fetch_day ORDER BY peak_popularity DESC, id)::INTEGER AS position,
    id, peak_popularity, fetches
FROM peaks QUALIFY position <= 10
