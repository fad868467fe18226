WITH gains AS (
    SELECT
        id,
        last(title ORDER BY fetched_at, record_id) AS title,
        last(vote_count ORDER BY fetched_at, record_id)
            - first(vote_count ORDER BY fetched_at, record_id) AS votes_gained,
        (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6 AS days
    FROM movies WHERE id IS NOT NULL AND vote_count IS NOT NULL GROUP BY id
)
SELECT
    id, row_number() OVER (ORDER BY votes_gained / days DESC, id)::INTEGER AS position, title, votes_gained,
    votes_gained / days AS votes_per_day
FROM gains WHERE days >= 1 QUALIFY position <= 100
