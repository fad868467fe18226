WITH sorted AS (
    SELECT genre, count(*) AS n, list(roi ORDER BY roi) AS rois, avg((roi < 1)::INTEGER) AS loss_share
    FROM {{film_genres}} WHERE roi IS NOT NULL GROUP BY genre
)
SELECT
    genre, n AS film_count, rois[1] AS min_roi, rois[(n + 3) // 4] AS q1_roi, rois[(n + 1) // 2] AS median_roi,
    rois[(3 * n + 3) // 4] AS q3_roi, rois[n] AS max_roi, loss_share
FROM sorted
