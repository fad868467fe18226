WITH members AS (SELECT id, genre, roi, count(*) OVER (PARTITION BY genre) AS genre_films FROM {{film_genres}})
SELECT
    a.genre AS genre_a,
    b.genre AS genre_b,
    count(*) AS film_count,
    count(*) * (SELECT count(DISTINCT id) FROM members) / (min(a.genre_films) * min(b.genre_films)) AS lift,
    count(a.roi) AS roi_films,
    avg(a.roi) AS avg_roi
FROM members AS a JOIN members AS b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre
