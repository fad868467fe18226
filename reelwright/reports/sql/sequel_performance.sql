SELECT
    id,
    collection_id,
    (row_number() OVER entries)::INTEGER AS entry_number,
    (release_date - lag(release_date) OVER entries)::INTEGER AS days_since_previous,
    revenue_musd / nullif(lag(revenue_musd) OVER entries, 0) AS revenue_ratio,
    vote_average - lag(vote_average) OVER entries AS rating_change,
    sum(revenue_musd) OVER entries AS running_revenue_musd
FROM {{films}} WHERE collection_id IS NOT NULL AND release_date IS NOT NULL
WINDOW entries AS (PARTITION BY collection_id ORDER BY release_date, id)
