WITH weighted AS (
    SELECT *, (vote_count * vote_average + 100 * avg(vote_average) OVER ()) / (vote_count::DOUBLE + 100)
        AS weighted_rating
    FROM {{films}} WHERE vote_average IS NOT NULL AND vote_count >= 10
)
SELECT
    id, row_number() OVER (ORDER BY weighted_rating DESC, id)::INTEGER AS position,
    title, vote_count, vote_average, weighted_rating
FROM weighted QUALIFY position <= 250
