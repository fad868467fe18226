WITH listings AS (
    SELECT trim(unnest(string_split(genres, '|')), ' ') AS genre, roi FROM {{films}} WHERE roi IS NOT NULL
)
SELECT genre, row_number() OVER (ORDER BY avg(roi), genre)::INTEGER AS position, avg(roi) AS avg_roi
FROM listings WHERE genre <> '' GROUP BY genre
